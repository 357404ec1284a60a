"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps each document's measurements and
one bit per failed rule, so a new policy (a named set of rules) or an ablation ("what would we
keep without this rule?") is a bitwise operation on a few bytes, not another pass over the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.columns import BLANKS, let, packed, shingles, unpacked, words

SYMBOLS = "#*$%&|<>"
CAPITALS = "A-Z"


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition over the measurements; ``bit`` never changes once stored."""
    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "capitals", "100 * n_capitals > 40 * word_chars"),
    Rule(4, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(5, "endless_words", "word_chars > 25 * n_words"),
)

#: Versioned policies: a version is never edited, only followed by another.
POLICIES = {
    "base-1": ("few_words", "repeated_words"),
    "web-1": ("few_words", "repeated_words", "symbols", "capitals", "repeated_lines", "endless_words"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def policy_mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in POLICIES[policy])


def _repeat_words(word_list: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        twice = F.filter(ordered, lambda e, k: same(e, F.get(ordered, k - 1)) | same(e, F.get(ordered, k + 1)))
        return F.sort_array(F.transform(twice, lambda e: e["i"]))

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0))
                .otherwise(let(let(placed, repeated), covered)))
    return let(shingles(word_list, 3), count)


def _count_of(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", "")).cast("long")


def ledger(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each input row with its measurements and ``failed_rules``, a bit per failed rule.

    A NULL text counts as empty.  Input columns named like a measurement are replaced.
    """
    body = F.coalesce(F.col("row")[text], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    found = (docs.select(packed(docs))
             .withColumn("measured", let(words(body), lambda w: F.struct(
                 F.size(w).cast("long").alias("n_words"),
                 F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                 _repeat_words(w).cast("long").alias("n_repeat_words"))))
             .withColumn("lined", let(lines, lambda x: F.struct(
                 F.size(x).cast("long").alias("n_lines"),
                 (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))))
             .withColumn("marked", F.struct(_count_of(body, SYMBOLS).alias("n_symbols"),
                                            _count_of(body, CAPITALS).alias("n_capitals"))))
    flat = found.select("row", F.struct("measured.*", "lined.*", "marked.*").alias("m"))
    failed = F.lit(0).cast("long")
    # The conditions name plain measurements; they are read from the struct, not from the input.
    named = flat.select("row", "m", *[F.col("m")[m].alias(m) for m in MEASURES])
    for rule in rules:
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long"))
    named = named.select("row", "m", failed.alias("failed"))
    return named.select(*unpacked(docs, **{m: F.col("m")[m] for m in MEASURES}, failed_rules=F.col("failed")))


def passes(failed_rules: Column, policy: str = "web-1") -> Column:
    """Whether a ledger row meets a policy."""
    return failed_rules.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(entries: DataFrame, policy: str = "web-1", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of a policy: documents failing it, and those that only it rejects.

    The ledger is first counted per distinct bitmask (at most one row per combination of rules).
    """
    mask = policy_mask(policy, rules)
    counts = (entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed"))
              .agg(F.count(F.lit(1)).alias("n")))
    table = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
                                for r in rules if mask >> r.bit & 1])).alias("r")
    return (counts.select("failed", "n", table).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_by_it_alone")))


def keep_good(docs: DataFrame, text: str = "text", policy: str = "web-1") -> DataFrame:
    """The documents that meet a policy, with their own columns only."""
    entries = ledger(docs.select(packed(docs, "document"), F.col(f"`{text}`").alias("body")), "body")
    return entries.where(passes(F.col("failed_rules"), policy)).select("document.*")
