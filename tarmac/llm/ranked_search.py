"""The best matching documents of every search item, by a K2-treap over the grid of terms and documents.

Each grid point is a term's impact in a document.  The grid is halved along both axes again and again;
every cell that isn't empty keeps its largest impact and which of its parts aren't empty.  An item
follows the cells of all its terms' rows down together, always from the range of documents with the
highest bound, so it meets the documents in the order of their scores and stops when no range can do better.

Each task builds the grids of the documents that it reads, so nothing but the winners is shuffled.
Items are searched in lots of a bounded size, since tasks need their terms at once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import materialize, new_work_dir

#: Documents of one grid, and characters of items that are searched together.
COLUMNS, LOT = 1 << 17, 1 << 25
#: A term is a run of digits, letters and characters beyond ASCII; other bytes become spaces.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: Column) -> Column:
    """The terms of a text, A-Z in lower case."""
    low = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(low, F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"), F.lit(1))


def _count(vocabulary):
    """``doc_id``, the number of terms, and which of the items' terms a document has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_of = vocabulary.value.get
        for batch in batches:
            sizes, rows, times = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").translate(_TERMS).split()
                found = Counter(map(row_of, words))
                found.pop(None, None)
                sizes.append(len(words))
                rows.append(list(found))
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(rows, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n", "rows", "times"])
    return run


def _half(places: np.ndarray, bits: int, level: int) -> np.ndarray:
    """Which half of its cell a row or column lies in; an axis that is used up isn't halved any more."""
    return places >> bits - 1 - level & 1 if level < bits else np.zeros_like(places)


class Treap:
    """Nested cells over points (row, column, impact); cell 0 is empty, cell 1 is the whole grid.

    ``most`` is a cell's largest impact, ``parts`` has a bit for each of its four parts that holds a
    point, and ``first`` is the first of these parts, the others follow it.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.row_bits, self.column_bits = int(rows.max()).bit_length(), int(columns.max()).bit_length()
        self.depth = max(self.row_bits, self.column_bits, 1)
        code = np.zeros(len(rows), np.int64)
        for level in range(self.depth):
            code = code << 2 | _half(rows, self.row_bits, level) << 1 | _half(columns, self.column_bits, level)
        order = np.argsort(code)
        code, most = code[order], impacts[order]
        levels = [(most, np.zeros_like(most), np.zeros_like(most))]
        for _ in range(self.depth):
            part, code = 1 << (code & 3), code >> 2
            first = np.flatnonzero(np.diff(code, prepend=-1))
            code, most = code[first], np.maximum.reduceat(most, first)
            levels.append((most, np.bitwise_or.reduceat(part, first), first))
        levels.reverse()
        begins = np.cumsum([1] + [len(most) for most, _, _ in levels])
        levels = [(most, parts, first + begin) for (most, parts, first), begin in zip(levels, begins[1:])]
        self.most, self.parts, self.first = (np.concatenate([[0], *x]) for x in zip(*levels))

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, width: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Columns and weighted sums of the ``k`` best columns above 0, equal sums by column."""
        known = rows >> self.row_bits == 0  # a grid ends at its last row
        rows, weights = rows[known], weights[known]
        lower = np.array([_half(rows, self.row_bits, level) for level in range(self.depth)])
        cells, level, start = np.ones((1, len(rows)), np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        bound, done, sums = self.most[cells] @ weights, start[:0], start[:0]
        while len(bound):
            order = np.lexsort((start, -bound))
            now, later = order[:width], order[width:]
            ranges = [(cells[later], level[later], start[later], bound[later])]
            for half in (0, 1):
                split = now[(half == 0) | (level[now] < self.column_bits)]
                at, own = cells[split], level[split]
                part, has = lower[own] << 1 | half, self.parts[at]
                below = np.where(has >> part & 1, self.first[at] + np.bitwise_count(has & (1 << part) - 1), 0)
                begin = start[split] + (half << np.maximum(self.column_bits - 1 - own, 0))
                ranges.append((below, own + 1, begin, self.most[below] @ weights))
            cells, level, start, bound = (np.concatenate(x) for x in zip(*ranges))
            ready = level == self.depth
            done, sums = np.concatenate([done, start[ready]]), np.concatenate([sums, bound[ready]])
            order = np.lexsort((done, -sums))[:k]
            done, sums = done[order], sums[order]
            keep = ~ready & (bound > 0)
            if len(done) == k:
                keep &= (bound > sums[-1]) | (bound == sums[-1]) & (start < done[-1])
            cells, level, start, bound = cells[keep], level[keep], start[keep], bound[keep]
        return done[sums > 0], sums[sums > 0]


def _search(items, documents: int, total: int, k: int):
    """Each item's ``k`` best documents of every grid."""
    def grid(ids: np.ndarray, n: np.ndarray, column: np.ndarray, rows: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        length = 10 + 90 * n * documents // total
        treap = Treap(rows, place[column], 1_000_000_000 * times // (1000 * times + 8 * length[column]))
        for item, (own, weights) in enumerate(items.value):
            found, score = treap.best(own, weights, k) if len(own) else (order[:0], order[:0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), item)), pa.array(ids[order[found]]), pa.array(score)],
                                             ["item", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            rows = table["rows"].combine_chunks()
            column = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
            yield from grid(table["doc_id"].to_numpy(), table["n"].to_numpy(), column,
                            rows.flatten().to_numpy().astype(np.int64), table["times"].combine_chunks().flatten().to_numpy())

        for batch in batches:
            if held and sum(map(len, held)) + len(batch) > COLUMNS:
                yield from flush()
            held.append(batch)
        if sum(map(len, held)):
            yield from flush()
    return run


def ranked_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text", k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``k`` best documents of every item, equal scores by id.

    A document scores for each of the item's terms, once, the term's weight (rarer terms weigh more)
    times its impact, which grows with the term's share of the text.  All of it is in whole numbers.
    Only scores above 0 count.  NULL texts have no terms.  Item rows that repeat an id, or have none, are
    one item with all their terms.  Repeated document rows each count; those without an id aren't returned.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "ranked-search")
    wanted = materialize(
        items.groupBy(F.col(f"`{item_id}`").alias("item_id"))
        .agg(F.array_distinct(F.flatten(F.collect_list(terms(F.col(f"`{item_text}`"))))).alias("terms")), f"{work}/items")
    size = wanted.agg(F.sum(F.length(F.array_join("terms", " ")))).first()[0] or 0
    lots = 1 + size // LOT
    slim = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    found = [_ranked_lot(slim, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(lots)) == lot), k, f"{work}/{lot}")
             for lot in range(lots)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _ranked_lot(docs: DataFrame, wanted: DataFrame, k: int, work: str) -> DataFrame:
    context = docs.sparkSession.sparkContext
    lot = wanted.collect()  # about LOT characters
    vocabulary = {term: row for row, term in enumerate(sorted({term for item in lot for term in item.terms}))}
    counts = materialize(docs.mapInArrow(_count(context.broadcast({t.encode(): r for t, r in vocabulary.items()})),
                                         "doc_id long, n long, rows array<int>, times array<long>"), f"{work}/counts")
    documents, total = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    held = dict(counts.select(F.explode("rows").alias("row")).groupBy("row").count().collect())
    weight = {row: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for row, n in held.items()}
    plans = [np.array([(r, weight[r]) for r in sorted(map(vocabulary.get, item.terms)) if weight.get(r)], np.int64)
             .reshape(-1, 2).T for item in lot]
    best = (counts.where("doc_id IS NOT NULL AND size(rows) > 0")
            .mapInArrow(_search(context.broadcast(plans), documents, total, k), "item long, doc_id long, score long"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = docs.sparkSession.createDataFrame([(n, item.item_id) for n, item in enumerate(lot)],
                                              f"item long, item_id {wanted.schema['item_id'].dataType.simpleString()}")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(names, "item").select("item_id", "rank", "doc_id", "score"))
