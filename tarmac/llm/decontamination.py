"""Benchmark items inside training documents.

A short test item inside a long document has a tiny Jaccard similarity, so the search is by
containment.  Items are partitioned by size.  Each partition has a signature table of its own, the
smallest hashes of every item's word shingles, and a threshold of its own: how many of these minima a
document must hold to be a candidate.  Small items are represented whole, larger ones by a fixed number
of minima, so one phrase that many items share doesn't make a candidate.  The exact share of shingles decides.
"""

from __future__ import annotations

from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.columns import let, packed, shingles, words
from tarmac.session import materialize, new_work_dir

#: Most minima in a signature; items with no more shingles are compared whole.
MINIMA = 32


def needed_minima(size: int, least: float, miss: float) -> int:
    """How many of ``size`` minima a document must hold, so that one at the threshold fails with a chance of ``miss`` at most.

    A document that holds a share ``least`` of an item holds each minimum with that chance.  The minima are
    drawn without replacement, so their number varies less than the binomial one used here.
    """
    fails, needed = 0.0, 0
    while needed < size:
        fails += comb(size, needed) * least ** needed * (1 - least) ** (size - needed)
        if fails > miss:
            break
        needed += 1
    return max(needed, 1)


def _signatures(items: DataFrame, least: float, miss: float) -> DataFrame:
    """``item_id``, ``minimum`` and ``needed``: the signature table and threshold of every size partition."""
    size = F.size("set")
    whole = F.greatest(F.ceil(size * F.lit(least) - 1e-9), F.lit(1))
    needed = F.when(size <= MINIMA, whole).otherwise(needed_minima(MINIMA, least, miss))
    return items.select("item_id", needed.cast("int").alias("needed"),
                        F.explode(F.slice(F.sort_array("set"), 1, MINIMA)).alias("minimum"))


def _shingle_set(text: Column, lengths: list[int]) -> Column:
    """The distinct shingles of all the given numbers of words."""
    listed = words(F.lower(text))
    if len(lengths) == 1:
        return F.array_distinct(shingles(listed, lengths[0]))
    return F.array_distinct(let(listed, lambda w: F.concat(*[shingles(w, n) for n in lengths])))


def contained_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", n: int = 5, least: float = 0.8,
                    miss: float = 1e-4) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` where the document holds at least ``least`` of the item's shingles.

    Shingles are ``n`` lower-cased words; an item of fewer words is one shingle as a whole.  NULL and
    empty items have none and are never found.  ``containment`` is the exact share; a repeated id is
    reported once with its best share.  ``miss`` bounds the chance that the search passes over a pair at
    the threshold.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "decontamination")
    listed = words(F.lower(F.col(f"`{item_text}`")))
    own = F.when(F.size("words") >= n, shingles(F.col("words"), n))
    for short in range(1, n):
        own = own.when(F.size("words") == short, shingles(F.col("words"), short))
    items = materialize(
        benchmark.select(F.col(f"`{item_id}`").alias("item_id"), listed.alias("words"))
        .select("item_id", F.least(F.size("words"), F.lit(n)).alias("length"), F.array_distinct(own).alias("set"))
        .where(F.size("set") > 0).withColumn("item", F.xxhash64("item_id", "set")), work + "/items")
    lengths = sorted(r.length for r in items.select("length").distinct().collect()) or [n]  # n numbers at most
    signatures = materialize(_signatures(items.select(F.col("item").alias("item_id"), "set").distinct(), least, miss),
                             work + "/signatures")
    # Rows that repeat an id are searched one by one, told apart by their texts.
    slim = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(F.col(f"`{text}`")).alias("row"),
                       F.col(f"`{text}`").alias("text"))
    each_shingle = F.explode(_shingle_set(F.col("text"), lengths))
    # The files of the small tables have a known size: Spark broadcasts them if it is small and shuffles otherwise.
    candidates = materialize(
        slim.select("doc_id", "row", each_shingle.alias("minimum")).join(signatures, "minimum")
        .groupBy("doc_id", "row", F.col("item_id").alias("item"))
        .agg(F.count(F.lit(1)).alias("held"), F.first("needed").alias("needed"))
        .where("held >= needed").select("doc_id", "row", "item"), work + "/candidates")
    parts = items.select("item", F.explode("set").alias("shingle")).distinct()
    held = (slim.join(candidates.select("doc_id", "row").distinct(), ["doc_id", "row"], "left_semi")
            .select("doc_id", "row", each_shingle.alias("shingle")).join(parts, "shingle")
            .groupBy("doc_id", "row", "item").agg(F.count(F.lit(1)).alias("held")))
    return (held.join(candidates, ["doc_id", "row", "item"], "left_semi").join(items, "item")
            .select("doc_id", "item_id", (F.col("held") / F.size("set")).alias("containment"))
            .where(F.col("containment") >= least)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item; rows without an id stay."""
    found = contained_items(docs, benchmark, doc_id, **options).select(F.col("doc_id").alias("found")).distinct()
    found = materialize(found, new_work_dir(docs.sparkSession, "contaminated") + "/ids")
    return (docs.select(packed(docs)).join(found, F.col("row")[doc_id] == F.col("found"), "left_anti")
            .select("row.*"))
