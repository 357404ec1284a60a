"""Hard negatives for contrastive training: rows of another label that are nearly as close as the positives.

Vectors are ordered by label and along a Hilbert curve and stored in blocks.  A zone map keeps the
smallest and largest value of every dimension in each block, so interval arithmetic bounds all inner
products of an anchor with a block's rows.  These bounds alone also show how many rows of a block must
lie in a window of scores.  An anchor reads only the blocks that may still change its result, and reads
them whole: results are exact, whatever the bounds leave out.

Scores are integer inner products, so they don't depend on the order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import materialize, new_work_dir

#: Rows of a block and anchors of a group; zone maps that are looked at together.
ROWS, ZONES = 1024, 4096
NONE = np.iinfo(np.int64).min
EVERY_SCORE = (NONE + 1, np.iinfo(np.int64).max)


def hilbert_keys(levels: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve as rows of bytes, for rows of coordinates below ``2 ** bits``."""
    x = levels.T.astype(np.uint8)
    for k in range(bits - 1, 0, -1):  # undo the turns of the subcubes, from the largest
        low = np.uint8((1 << k) - 1)
        for axis in x:
            far = (axis >> k & 1).astype(bool)
            swap = np.where(far, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(far, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> k & 1, np.uint8((1 << k) - 1), np.uint8(0))
    planes = (x ^ turn) >> np.arange(bits - 1, -1, -1, dtype=np.uint8)[:, None, None] & 1
    return np.packbits(planes.reshape(-1, x.shape[1]), axis=0).T


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float64 if most < 2 ** 53 else np.int64  # floats are exact up to there, and much faster
    return (a.astype(kind) @ b.T.astype(kind)).astype(np.int64)


def _matrix(x: np.ndarray) -> bytes:
    """A matrix in the smallest integers that hold it; the first byte is their size."""
    kind = next(t for t in ("<i2", "<i4", "<i8") if (x.astype(t) == x).all())
    return bytes([int(kind[2])]) + x.astype(kind).tobytes()


def _unpack(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).reshape(rows, -1).astype(np.int64)


def _longs(x: np.ndarray) -> bytes:
    return x.astype("<i8").tobytes()


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _ordered(centre: np.ndarray, spread: np.ndarray):
    """Adds ``place``, the position on the curve; the dimensions that vary most come first."""
    first = np.argsort(-spread, kind="stable")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _rows(batch.column("vector"))
            levels = np.clip(np.floor((values - centre) / spread + 2), 0, 3)[:, first]
            places = [key.tobytes() for key in hilbert_keys(levels, 2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.binary())], [*batch.schema.names, "place"])
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows as one row per block, with its zone map."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
            values = _rows(part.column("vector"))
            by_id = np.argsort(ids)  # so that equal scores keep the order of the ids
            yield pa.RecordBatch.from_pylist([{
                "n": len(ids), "ids": _longs(ids[by_id]), "labels": _longs(labels[by_id]), "vectors": _matrix(values[by_id]),
                "low": _longs(values.min(0)), "high": _longs(values.max(0)),
                "first_label": labels.min(), "last_label": labels.max()}])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive anchors as one row per group; absent windows hold no score."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            windows = part.column("windows").to_pylist()
            bounds = np.tile(np.array([1, 0], np.int64), (len(part), max(map(len, windows)), 1))
            for own, some in zip(bounds, windows):
                own[:len(some)] = [(w["low"], w["high"]) for w in some]
            yield pa.RecordBatch.from_pylist([{
                "n_anchors": len(part), "anchors": _longs(part.column("id").to_numpy()),
                "own_labels": _longs(part.column("label").to_numpy()), "own_vectors": _matrix(_rows(part.column("vector"))),
                "windows": _longs(bounds)}])


def _choose(same: bool, most: int):
    """The blocks that the anchors of a group must read, with the anchors' places in the group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            anchors, labels = _unpack(row["own_vectors"], row["n_anchors"]), np.frombuffer(row["own_labels"], "<i8")[:, None]
            zones = row["zones"]
            low, high = (np.frombuffer(b"".join(z[x] for z in zones), "<i8").reshape(len(zones), -1) for x in ("low", "high"))
            first, last, n = (np.array([z[x] for z in zones]) for x in ("first_label", "last_label", "n"))
            up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
            greatest, least = scores(up, high) + scores(down, low), scores(up, low) + scores(down, high)
            pure = first == last
            fitting = (first <= labels) & (labels <= last) if same else ~(pure & (first == labels))
            sure = fitting & pure if same else (labels < first) | (labels > last)
            needed = np.zeros_like(fitting)
            windows = np.frombuffer(row["windows"], "<i8").reshape(len(labels), -1, 2)
            for w in range(windows.shape[1]):
                bottom, top = windows[:, w].T[..., None]
                # Blocks that lie in the window for certain: below the score at which they hold enough rows, nothing matters.
                inside = np.where(sure & (least >= bottom) & (greatest <= top), least, NONE)
                order = np.argsort(~inside, axis=1)
                inside = np.take_along_axis(inside, order, 1)
                enough = np.cumsum(np.where(inside > NONE, n[order], 0), axis=1) > most  # one more: the anchor may be among them
                floor = np.take_along_axis(inside, enough.argmax(1)[:, None], 1)
                floor = np.where(enough.any(1)[:, None], np.maximum(floor, bottom), bottom)
                needed |= fitting & (greatest >= floor) & (least <= top) & (bottom <= top)
            some = np.flatnonzero(needed.any(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["group"]] * len(some), pa.int64()), pa.array([zones[k]["block"] for k in some], pa.int64()),
                 pa.array([_longs(np.flatnonzero(needed[:, k])) for k in some], pa.binary())], ["group", "block", "readers"])
    return run


def _read(same: bool, most: int, held: int = 64):
    """The best rows of each window; a task merges what its blocks give, for up to ``held`` groups at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for anchors, score, found in best.values():
                a, w, k = np.nonzero(score > NONE)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors[a], w, found[a, w, k], score[a, w, k])],
                                                 ["anchor", "window", "id", "score"])
            best.clear()

        for row in (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(len(batch))):
            anchors, who = np.frombuffer(row["anchors"], "<i8"), np.frombuffer(row["readers"], "<i8")
            windows = np.frombuffer(row["windows"], "<i8").reshape(len(anchors), -1, 2)
            if row["group"] not in best:
                if len(best) == held:
                    yield from flush()
                empty = (*windows.shape[:2], most)
                best[row["group"]] = anchors, np.full(empty, NONE), np.zeros(empty, np.int64)
            _, kept, kept_ids = best[row["group"]]
            ids, labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8")
            score = scores(_unpack(row["own_vectors"], len(anchors))[who], _unpack(row["vectors"], len(ids)))
            alike = np.frombuffer(row["own_labels"], "<i8")[who, None] == labels
            score[(alike != same) | (anchors[who, None] == ids)] = NONE
            order = np.argsort(~score, axis=1, kind="stable")  # ~ turns the order round and, unlike -, never overflows
            score, found = np.take_along_axis(score, order, 1), ids[order]
            for w in range(windows.shape[1]):
                low, high = windows[who, w].T[..., None]
                at = (score > high).sum(1)[:, None] + np.arange(most)
                new = np.take_along_axis(score, np.minimum(at, len(ids) - 1), 1)
                new = np.where((at < len(ids)) & (new >= low), new, NONE)
                new_ids = np.take_along_axis(found, np.minimum(at, len(ids) - 1), 1)
                both, both_ids = np.hstack([kept[who, w], new]), np.hstack([kept_ids[who, w], new_ids])
                first = np.lexsort((both_ids, ~both), axis=1)[:, :most]
                kept[who, w], kept_ids[who, w] = np.take_along_axis(both, first, 1), np.take_along_axis(both_ids, first, 1)
        yield from flush()
    return run


def _best(anchors: DataFrame, blocks: DataFrame, same: bool, most: int, work: str) -> DataFrame:
    """``anchor``, ``window``, ``rank``, ``id`` and ``score``: the first ``most`` rows in each window of each anchor."""
    zones = blocks.select("block", "n", "low", "high", "first_label", "last_label")
    lots = -(-blocks.count() // ZONES)
    lot = F.pmod(F.xxhash64("block"), F.lit(max(lots, 1)))
    zones = zones.groupBy(lot.alias("lot")).agg(F.collect_list(F.struct(*zones.columns)).alias("zones"))
    groups = materialize(
        anchors.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id")
        .select("id", "label", "vector", "windows")
        .mapInArrow(_groups, "n_anchors long, anchors binary, own_labels binary, own_vectors binary, windows binary")
        .withColumn("group", F.monotonically_increasing_id()), f"{work}/groups")
    needed = materialize(
        groups.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(max(lots, 1) - 1)))).join(zones, "lot")
        .select("group", "n_anchors", "own_labels", "own_vectors", "windows", "zones")
        .mapInArrow(_choose(same, most), "group long, block long, readers binary"), f"{work}/needed")
    found = (needed.join(groups, "group").join(blocks.select("block", "ids", "labels", "vectors"), "block")
             .select("group", "readers", "anchors", "own_labels", "own_vectors", "windows", "ids", "labels", "vectors")
             .mapInArrow(_read(same, most), "anchor long, window long, id long, score long"))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``rows`` has ``id`` and ``label`` (integers) and ``vector`` (numbers); ``anchor`` is a condition on
    these that marks the anchors.  Components are rounded down to multiples of ``1 / scale`` and scores
    are inner products in these units.  An anchor's positives are its ``positives`` best other rows of
    the same label.  For each of them come the ``negatives`` best rows of other labels that score from
    ``least`` to ``most`` per cent of it.  Equal scores go by the smaller id.

    Rows with a NULL id, label, vector or component, or a component that is not finite, take no part.
    Of rows that repeat an id, the one of the smallest label and vector counts.  Shorter vectors end in zeros.
    """
    spark = rows.sparkSession
    work = new_work_dir(spark, "hard-negatives")
    vector = F.transform("vector", lambda x: x.cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
             .select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                     F.transform(vector, lambda x: F.floor(scale * x)).alias("vector")))
    whole = materialize(whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                        .select("id", "row.label", "row.vector"), f"{work}/rows")
    # One row per dimension comes to the driver.
    spread = (whole.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
              .agg(F.avg("x").alias("centre"), F.stddev_pop("x").alias("spread")).orderBy("at").collect())
    width = max(len(spread), 1)
    centre, deviation = np.zeros(width), np.ones(width)
    for k, one in enumerate(spread):
        centre[k], deviation[k] = one.centre, one.spread or 1
    full = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    placed = materialize(whole.withColumn("vector", full).mapInArrow(
        _ordered(centre, deviation), "id long, label long, vector array<long>, place binary"), f"{work}/placed")
    blocks = materialize(
        placed.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id")
        .select("id", "label", "vector")
        .mapInArrow(_blocks, "n long, ids binary, labels binary, vectors binary, low binary, high binary, "
                             "first_label long, last_label long")
        .withColumn("block", F.monotonically_increasing_id()), f"{work}/blocks")

    window = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    chosen = placed.where(anchor)
    near = materialize(_best(chosen.withColumn("windows", F.array(window(*map(F.lit, EVERY_SCORE)))), blocks, True, positives,
                             f"{work}/positives").select("anchor", "rank", "id", "score"), f"{work}/near")
    # Bounds in whole numbers: the least share rounded up, the most rounded down.  No row fits a negative score.
    share = lambda part, up: F.expr(f"score div 100 * {part} + (score % 100 * {part} + {99 * up}) div 100")
    ranges = near.where("score >= 0").groupBy("anchor").agg(F.array_sort(F.collect_list(
        F.struct("rank", share(least, 1).alias("low"), share(most, 0).alias("high")))).alias("windows"))
    asked = (chosen.join(ranges, F.col("id") == F.col("anchor"))
             .select("id", "label", "vector", "place", F.transform("windows", lambda w: window(w["low"], w["high"])).alias("windows")))
    far = _best(asked, blocks, False, negatives, f"{work}/negatives")
    pairs = near.select("anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return far.join(pairs, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
