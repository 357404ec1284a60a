"""Personal data in text: known formats, and identifiers found by the words before them.

Matches of known formats are seeds.  The two words before a seed form a lexical pattern; patterns
and the identifiers they precede form a graph, over which confidence is passed back and forth a few
times.  Identifiers of no known format that stand behind trusted patterns are reported too.
Everything is built-in SQL functions; all regular expressions run in linear time without recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.columns import let
from tarmac.session import materialize, new_work_dir

LOCAL = "A-Za-z0-9._%+-"
#: Known formats in reporting order.  A match starts where its first run of characters does.
FORMATS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a format to be looked for at all.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9 -]{11,}[0-9]", "phone": r"\+[0-9]"}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Identifier-like words: five digits or more.
IDENTIFIER = r"(?<![A-Za-z0-9/_-])(?=(?:[A-Za-z/_-]*+[0-9]){5})[A-Za-z0-9/_-]++"
SPAN = "array<struct<start:int,end:int,kind:string,value:string>>"
#: A span with the text before it, from which its pattern is taken.
PLACED = "array<struct<start:int,end:int,kind:string,value:string,near:string>>"


def running_sums(numbers: Column) -> Column:
    """The sum up to each number of a non-empty array.

    The numbers are added up within runs and then run by run, with runs as long as the cube root of the
    array, so that even a hundred thousand take little time; a single pass would copy its result at every step.
    """
    total = lambda some: F.aggregate(some, F.lit(0), lambda a, b: a + b)
    upto = lambda some: F.transform(some, lambda x, k: total(F.slice(some, 1, k + 1)))

    def joined(runs: Column) -> Column:
        return let(let(F.transform(runs, total), upto), lambda ends: F.flatten(F.transform(runs, lambda run, k: F.transform(
            upto(run), lambda x: x + F.coalesce(F.get(ends, k - 1), F.lit(0))))))
    return let(F.ceil(F.cbrt(F.size(numbers))).cast("int"), lambda width: let(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / width).cast("int")),
        lambda k: F.slice(numbers, k * width + 1, width)), joined))


def _spans(text: Column, kind: str, pattern: str, needs: str) -> Column:
    """All matches with their positions in code points, from the lengths of matches and gaps."""
    def placed(found: Column, gaps: Column) -> Column:
        near = lambda k: F.concat(*[F.coalesce(F.get(x, k - back), F.lit("")) for back in (3, 2, 1) for x in (gaps, found)], F.get(gaps, k))
        lengths = F.transform(found, lambda match, k: F.length(F.get(gaps, k)) + F.length(match))
        return let(let(lengths, running_sums), lambda ends: F.transform(found, lambda match, k: F.struct(
            (F.get(ends, k) - F.length(match)).alias("start"), F.get(ends, k).alias("end"), F.lit(kind).alias("kind"),
            match.alias("value"), near(k).alias("near"))))

    matches = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, pattern), lambda gaps: placed(found, gaps))))
    return F.coalesce(F.when(text.rlike(needs), matches), F.array().cast(PLACED))


def _words_before(near: Column) -> Column:
    """The two words before the one in which a span begins, read backwards from the span."""
    blank, solid = r"[ \x09-\x0D]", r"[^ \x09-\x0D]"
    return F.lower(F.reverse(F.regexp_extract(F.reverse(near), f"^{solid}*+{blank}++({solid}++{blank}++{solid}++)", 1)))


def _luhn(digits: Column) -> Column:
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    digit = lambda k: F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int")
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0),
                       lambda total, k: total + F.when(k % 2 == 1, double(digit(k))).otherwise(digit(k))) % 10 == 0


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]+", "")
    n = F.length(digits)
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
            .when(span["kind"] == "card", F.when((n >= 13) & (n <= 19), _luhn(digits)).otherwise(F.lit(False)))
            .when(span["kind"] == "phone", (n >= 9) & (n <= 15)).otherwise(F.lit(True)))


def known_spans(text: Column) -> Column:
    """Valid matches of all known formats, by kind in reporting order and then by start."""
    return F.concat(*[F.filter(_spans(text, k, p, NEEDS[k]), _valid) for k, p in FORMATS.items()])


def _trusted(mentions: DataFrame, rounds: int, support: int, confidence: float) -> DataFrame:
    """Patterns that precede at least ``support`` different seeds and mostly trusted values."""
    edges = mentions.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    scored = edges.withColumn("trust", F.col("seed").cast("double"))
    patterns = None
    for _ in range(rounds):
        patterns = (scored.groupBy("pattern").agg(F.avg("trust").alias("score"), F.sum("seed").alias("seeds"))
                    .where(F.col("seeds") >= support))
        values = (edges.join(patterns.select("pattern", "score"), "pattern").groupBy("value")
                  .agg(F.max("score").alias("trust")))
        scored = (edges.join(values, "value", "left").select(
            "pattern", "value", "seed", F.when(F.col("seed") == 1, 1.0).otherwise(F.coalesce("trust", F.lit(0.0))).alias("trust")))
    return patterns.where(F.col("score") >= confidence).select("pattern")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rounds: int = 3,
                       support: int = 3, confidence: float = 0.8) -> DataFrame:
    """``doc_id``, ``known`` and ``discovered`` for every row: spans (start, end, kind, value) in code points.

    A NULL text has no spans; rows with equal or NULL ids stay apart.
    """
    work = new_work_dir(docs.sparkSession, "personal-data")
    body = F.coalesce(F.col("text"), F.lit(""))
    slim = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    others = lambda known: F.filter(_spans(body, "context", IDENTIFIER, "[0-9]"), lambda s: ~F.exists(
        known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    mention = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
                                 s["value"].alias("value"), _words_before(s["near"]).alias("pattern"))
    found = let(known_spans(body), lambda known: F.struct(
        F.transform(known, lambda s: F.struct(
            *[s[x].alias(x) for x in ("start", "end", "kind", "value")])).alias("known"), F.transform(F.concat(known, others(known)), mention).alias("mentions")))
    # The row number is written with its row, so it stays the same when a task is run again.
    rows = materialize(slim.select("doc_id", found.alias("found"), F.monotonically_increasing_id().alias("row"))
                       .select("row", "doc_id", "found.known", "found.mentions"), f"{work}/rows")
    mentions = (rows.where(F.size("mentions") > 0).select("row", F.explode("mentions").alias("m"))
                .select("row", "m.*", (F.col("m.kind") != "context").cast("int").alias("seed"))
                .where("pattern <> ''"))
    trusted = materialize(_trusted(mentions, rounds, support, confidence), f"{work}/patterns")
    discovered = (mentions.where("seed = 0").join(trusted, "pattern", "left_semi").groupBy("row")
                  .agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind", "value"))).alias("discovered")))
    return rows.join(discovered, "row", "left").select(
        "doc_id", "known", F.coalesce("discovered", F.array().cast(SPAN)).alias("discovered"))
