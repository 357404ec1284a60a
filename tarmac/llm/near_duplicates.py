"""Near-duplicate documents by SetSketch registers.

A document's set is its distinct word shingles.  Each register of its sketch holds the smallest
of exponentially distributed hash values on a logarithmic scale, truncated to 16 bits: sketches of
parts merge by the maximum, and the chance that two sketches agree in a register follows the
similarity of the sets.  Bands of registers find candidates, a joint likelihood estimate over all
registers drops the hopeless ones, and the full sets decide.

Groups of copies never produce all their pairs.  Documents with equal sets form one class; in a
band's bucket every class is compared with one hub only, the class that meets most others.  What
stays apart in a small bucket is compared pair by pair.  In a large one, classes are described by how
they differ from the hub: two of them can only be similar if they share most of these differences, so
an index of each one's rarest differences finds every such pair and hardly any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tarmac.llm.arrays import shingle_set, word_hashes
from tarmac.llm.columns import packed
from tarmac.llm.components import components
from tarmac.session import materialize, new_work_dir, setting

REGISTERS = 128
BASE = 1.001
RATE = 20.0
TOP = (1 << 16) - 1
#: Buckets of up to so many classes are compared pair by pair.
SMALL = 8
#: Rows, each with up to two whole texts, that a Python worker gets at once.
BATCH = "2000"
_odd = np.random.default_rng(7).integers(1, 1 << 63, size=(2, REGISTERS), dtype=np.uint64)
_FLIP, _TIMES = _odd[0], _odd[1] * np.uint64(2) + np.uint64(1)


def registers(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SetSketch registers of consecutive non-empty sets: one row of ``REGISTERS`` 16-bit values each."""
    least = np.empty((len(starts), REGISTERS), dtype=np.uint64)
    for k in range(REGISTERS):
        least[:, k] = np.minimum.reduceat((sets ^ _FLIP[k]) * _TIMES[k], starts)
    uniform = (least.astype(np.float64) + 0.5) / 2.0 ** 64
    exponential = -np.log1p(-np.minimum(uniform, 1 - 2.0 ** -53)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(">u2")


def _sketch(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for first, words, at in word_hashes(texts):
                sets = [shingle_set(words[a:b], n) for a, b in zip(at[:-1], at[1:])]
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                sketches: list = [None] * len(sets)
                keys: list = [None] * len(sets)
                if len(full):
                    rows = registers(np.concatenate(sets), (np.cumsum(sizes) - sizes)[full])
                    for k, row in zip(full, rows):
                        sketches[k], keys[k] = row.tobytes(), xxhash.xxh3_128_digest(sets[k].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(sets)), pa.array(sizes), pa.array(keys, pa.binary()),
                     pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "set_key", "sketch"])
    return run


def bands_for(least: float, miss: float = 1e-5) -> int:
    """Registers per band: as many as keep the chance to overlook a pair at the threshold below ``miss``."""
    return max((r for r in range(1, 9) if (1 - least ** r) ** (REGISTERS // r) < miss), default=1)


@F.pandas_udf(DoubleType())
def estimated_similarity(one: pd.Series, other: pd.Series, n_one: pd.Series, n_other: pd.Series) -> pd.Series:
    """Maximum-likelihood Jaccard similarity of two sketches whose set sizes are known.

    The likelihood weighs how many registers are larger in one, larger in the other, and equal.
    """
    if not len(one):
        return pd.Series([], dtype=float)
    a = np.frombuffer(b"".join(one), dtype=">u2").reshape(len(one), -1).astype(np.int32)
    b = np.frombuffer(b"".join(other), dtype=">u2").reshape(len(one), -1).astype(np.int32)
    more, less = (a > b).sum(1), (a < b).sum(1)
    u = (n_one / (n_one + n_other)).to_numpy()
    v = 1 - u
    best, best_at = np.full(len(one), -np.inf), np.zeros(len(one))
    chance = lambda x: np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)
    for share in np.linspace(0, 1, 201):
        j = share * np.minimum(u / v, v / u)  # the similarity can't exceed the ratio of the sizes
        p, q = chance(u - v * j), chance(v - u * j)
        likelihood = (more * np.log(p) + less * np.log(q)
                      + (REGISTERS - more - less) * np.log(np.clip(1 - p - q, 1e-12, 1)))
        better = likelihood > best
        best, best_at = np.where(better, likelihood, best), np.where(better, j, best_at)
    return pd.Series(best_at)


def _confirm(n: int, least: float):
    """Keeps the pairs whose full sets are similar enough; a run of rows with one hub reads its text once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            a, b, a_text, b_text = batch.columns
            keep = np.zeros(len(a), dtype=bool)
            for first, words, at in word_hashes(a_text):
                for k, (i, j) in enumerate(zip(at[:-1], at[1:]), first):
                    if hub != b[k].as_py():
                        hub = b[k].as_py()
                        hub_set = shingle_set(next(word_hashes(b_text.slice(k, 1)))[1], n)
                    mine = shingle_set(words[i:j], n)
                    shared = len(np.intersect1d(mine, hub_set, assume_unique=True))
                    keep[k] = shared >= least * (len(mine) + len(hub_set) - shared) - 1e-9
            yield pa.RecordBatch.from_arrays([x.filter(pa.array(keep)) for x in (a, b)], ["a", "b"])
    return run


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, n: int, least: float, work: str) -> DataFrame:
    """The pairs (a, b) that are similar, checked by estimate and then on the full texts."""
    side = lambda x: classes.select(F.col("id").alias(x), F.col("sketch").alias(f"{x}_sketch"),
                                    F.col("n_shingles").alias(f"{x}_n"))
    hopeful = materialize(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(F.least("a_n", "b_n") >= least * F.greatest("a_n", "b_n") - 1e-9)
        # Five standard deviations of the estimate below the threshold.
        .where(estimated_similarity("a_sketch", "b_sketch", "a_n", "b_n")
               >= least - 5 * (least * (1 - least) / REGISTERS) ** 0.5)
        .select("a", "b"), f"{work}/hopeful")
    both = (hopeful.join(texts.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b")
            .select("a", "b", "a_text", "b_text"))
    with setting(texts.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", BATCH):
        return materialize(both.mapInArrow(_confirm(n, least), "a long, b long"), f"{work}/links")


def _differences(n: int, least: float):
    """The shingles that a class has and its hub lacks, or the other way round, with two bounds.

    Let ``more`` and ``fewer`` be their numbers.  Two classes are similar if they have at least
    ``gap`` of the one plus ``weight`` of the other of these differences in common, where ``weight`` is
    (least * more + fewer) / (1 + least), and ``gap`` grows with what the class lacks to be similar to the hub.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            hubs, ids, groups, texts, hub_texts = batch.columns
            for first, words, at in word_hashes(texts):
                for k, (i, j) in enumerate(zip(at[:-1], at[1:]), first):
                    if hub != hubs[k].as_py():
                        hub = hubs[k].as_py()
                        hub_set = shingle_set(next(word_hashes(hub_texts.slice(k, 1)))[1], n)
                    mine = shingle_set(words[i:j], n)
                    more = np.setdiff1d(mine, hub_set, assume_unique=True)
                    fewer = np.setdiff1d(hub_set, mine, assume_unique=True)
                    total = len(more) + len(fewer)
                    gap = (least * (len(hub_set) + len(more)) - (len(hub_set) - len(fewer))) / (1 + least)
                    weight = (least * len(more) + len(fewer)) / (1 + least)
                    same = lambda x, kind: pa.array(np.full(total, x), kind)
                    yield pa.RecordBatch.from_arrays(
                        [same(hub, pa.int64()), same(ids[k].as_py(), pa.int64()), same(groups[k].as_py(), pa.int64()),
                         pa.array(np.concatenate([more, ~fewer]).view(np.int64)), same(total, pa.int32()),
                         same(gap, pa.float64()), same(weight, pa.float64())],
                        ["hub", "id", "group", "difference", "total", "gap", "weight"])
    return run


def _sharing_differences(around: DataFrame, texts: DataFrame, n: int, least: float, work: str) -> DataFrame:
    """All pairs (a, b) of different groups around a hub that may be similar.

    One class of such a pair is not similar to the hub.  The differences of each class are ranked from the
    rarest; if the first that two classes share has rank ``r`` in one of them, they share ``total - r + 1`` at most.
    """
    with setting(texts.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", BATCH):
        differences = materialize(
            around.join(texts, "id").join(texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub")
            .select("hub", "id", "group", "text", "hub_text")
            .mapInArrow(_differences(n, least), "hub long, id long, group long, difference long, total int, gap double, "
                                                "weight double"), f"{work}/differences")
    common = differences.groupBy("hub", "difference").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    order = Window.partitionBy("hub", "id").orderBy(F.coalesce("times", F.lit(1)), "difference")
    ranked = materialize(
        differences.join(common, ["hub", "difference"], "left")
        .withColumn("left", F.col("total") - F.row_number().over(order) + 1 + 1e-9)
        .where(F.col("times").isNotNull() & (F.col("left") >= F.when(F.col("gap") > 1e-9, F.col("gap")).otherwise(F.col("weight")))),
        f"{work}/ranked").select("hub", "difference", "id", "group", "left", "gap", "weight")
    far = ranked.where("gap > 1e-9").select("hub", "difference", F.col("id").alias("a"), F.col("group").alias("of"),
                                            F.col("left").alias("most"), F.col("gap").alias("short"))
    return (far.join(ranked, ["hub", "difference"])
            .where("of <> group AND least(most, left) >= short + weight AND (gap <= 1e-9 OR a < id)")
            .select("a", F.col("id").alias("b")).distinct())


def _buckets(classes: DataFrame, least: float) -> DataFrame:
    """``bucket`` and ``id`` for every band of every class that shares the bucket with another class."""
    width = bands_for(least)
    band = lambda k: F.xxhash64(F.lit(k), F.substring("sketch", 1 + 2 * width * k, 2 * width))
    rows = classes.select("id", F.explode(F.array(*[band(k) for k in range(REGISTERS // width)])).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return rows.join(shared, "bucket")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5,
                     least: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over similar pairs) and ``kept``.

    One row per input row.  Shingles are ``n`` lower-cased words; a shorter text is one shingle.
    Two documents are linked when their sets' Jaccard similarity is ``least`` or more.  Documents
    without words are linked with nothing.  Rows that repeat an id count as one document; rows
    without an id are kept, unlinked.
    """
    work = new_work_dir(docs.sparkSession, "near-duplicates")
    slim = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", BATCH):
        sketches = materialize(slim.mapInArrow(
            _sketch(n), "doc_id long, n_shingles long, set_key binary, sketch binary"), f"{work}/sketches")
    classes = materialize(
        sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        f"{work}/classes")
    members = materialize(_buckets(classes, least), f"{work}/buckets")
    met = members.groupBy("id").agg(F.sum("size").alias("met"))
    hubs = (members.join(met, "id").groupBy("bucket")
            .agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("hub")))
    pairs = materialize(members.join(hubs, "bucket").where("id <> hub")
                        .select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), f"{work}/pairs")
    wanted = materialize(members.select(F.col("id").alias("wanted")).distinct(), f"{work}/wanted")
    texts = materialize(slim.join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi")
                        .select(F.col("doc_id").alias("id"), "text").dropDuplicates(["id"]), f"{work}/texts")
    links = _links(pairs, classes, texts, n, least, f"{work}/hubs")

    # Classes of a bucket that no hub has joined yet may still be similar to one another.
    groups = components(links)
    placed = materialize(members.join(groups, "id", "left")
                         .select("bucket", "id", "size", F.coalesce("component", "id").alias("group")), f"{work}/placed")
    split = (placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low <> high").select("bucket"))
    apart = materialize(placed.join(split, "bucket"), f"{work}/apart")
    small = apart.where(F.col("size") <= SMALL)
    other = small.select("bucket", F.col("id").alias("b"), F.col("group").alias("other"))
    few = small.join(other, "bucket").where("group < other").select(F.col("id").alias("a"), "b")
    around = (apart.where(F.col("size") > SMALL).join(hubs, "bucket").where("id <> hub")
              .select("hub", "id", "group").distinct())
    rest = (few.unionByName(_sharing_differences(around, texts, n, least, work)).distinct()
            .join(pairs, ["a", "b"], "left_anti")
            .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "left_anti"))
    more = _links(materialize(rest, f"{work}/rest"), classes, texts, n, least, f"{work}/others")
    groups = components(links.unionByName(more))

    named = (classes.join(groups, "id", "left")
             .select("set_key", F.coalesce("component", "id").alias("component")))
    out = sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The input with one row of each group of near-duplicates: that of the smallest id, if any has one.

    Every row counts by itself, also if it repeats an id or has none.  The row keys are stored before
    they are used, so they stay the same when a task runs again.
    """
    work = new_work_dir(docs.sparkSession, "duplicates")
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("key"), packed(docs)), f"{work}/rows")
    groups = materialize(duplicate_groups(rows.select("key", F.col("row")[text].alias("text")), "key", "text", **options)
                         .select(F.col("doc_id").alias("key"), F.col("component_id").alias("group"), "kept"), f"{work}/groups")
    members = materialize(
        groups.join(groups.where("NOT kept").select("group").distinct(), "group", "left_semi")
        .join(rows.select("key", F.col("row")[doc_id].cast("long").alias("id")), "key")
        .select("group", "key", F.struct(F.col("id").isNull().alias("none"), "id", "key").alias("rank")), f"{work}/members")
    first = members.groupBy("group").agg(F.min("rank").alias("first"))
    dropped = materialize(members.join(first, "group").where(F.col("key") != F.col("first.key")).select("key"),
                          f"{work}/dropped")
    return rows.join(dropped, "key", "left_anti").select("row.*")
