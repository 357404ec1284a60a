"""Packing of tokenized documents into training sequences of several lengths.

A document's whole windows become sequences of their own; what remains is routed to the context
tier it fits (the window, half of it, a quarter, ...).  Each tier is packed from its longest pieces
down, gaps are filled from the shorter tiers, and the piece that doesn't fit any more is cut at the
gap's end.  So every sequence is exactly as long as its tier, except for the last of a task.
The sequences of a tier are then dealt into step groups of nearly equal attention cost.

Nothing is shuffled: each task packs the documents that it reads, and holds at most ``buffer``
tokens besides one batch.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import runs

WINDOW = 2048
TIERS = 4
OUT = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tier long, "
       "step_group long, token_ids binary")


class WordIds:
    """Token ids of texts, looked up by blank-separated word; only new words are encoded.

    The vocabulary never joins characters across blanks and knows no capitals, so a text's ids are those
    of its words in lower case.  Words and their ids are held in two Arrow columns, which take a few bytes
    a word.  Beyond ``most`` words, those that didn't come up since the last such time are dropped.
    """

    def __init__(self, path: str, end_id: int, most: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.words = pa.array([None], pa.large_binary())  # the first entry is a text's end, which equals no word
        self.ids = pa.array([end_id.to_bytes(4, "little")], pa.large_binary())
        self.used = np.ones(1, dtype=bool)

    def _encoded(self, words: pa.Array) -> pa.Array:
        new = [w.decode("utf-8", "replace") for w in words.to_pylist()]
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), dtype="<u4")
        ends = np.fromiter(accumulate(map(len, found), initial=0), dtype=np.int64) * 4
        return pa.Array.from_buffers(pa.large_binary(), len(new), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, and the end."""
        if len(self.words) > self.most:
            self.used[0] = True
            self.words, self.ids = self.words.filter(pa.array(self.used)), self.ids.filter(pa.array(self.used))
            self.used = np.zeros(len(self.words), dtype=bool)
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = split.flatten().cast(pa.large_binary())
        at = pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)
        missing = words.filter(pa.array(at < 0))
        new = missing.unique()
        at[at < 0] = pc.index_in(missing, new).to_numpy() + len(self.words)
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, *(self._encoded(new.slice(k, 4096)) for k in range(0, len(new), 4096))])
        self.used = np.append(self.used, np.zeros(len(new), dtype=bool))
        self.used[at] = True
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        joined = self.ids.take(pa.array(np.insert(at, ends, 0)))
        ids = np.frombuffer(joined.buffers()[2], dtype="<u4")
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int64)[ends + np.arange(1, len(ends) + 1)] // 4
        for begin, end in zip([0, *ends.tolist()], ends.tolist()):
            yield ids[begin:end]


@lru_cache(maxsize=1)
def word_ids(path: str, end_id: int) -> WordIds:
    """One vocabulary per worker process: later tasks find the words of earlier ones."""
    return WordIds(path, end_id)


def fill(pieces: list[tuple[int, int, int]], window: int = WINDOW, tiers: int = TIERS,
         last: bool = True) -> tuple[list[tuple[int, list[tuple[int, int, int]]]], list[tuple[int, int, int]]]:
    """Packs pieces (length, document, start) into sequences (tier, pieces) without gaps.

    Returns the sequences and what is too short to fill another one of the smallest tier; if
    ``last``, that goes into one more sequence, the only one that needs padding.
    """
    sequences = []
    rest = []
    for length, document, start in pieces:
        whole = length // window
        sequences += [(window, [(window, document, start + k * window)]) for k in range(whole)]
        if length % window:
            rest.append((length % window, document, start + whole * window))
    rest.sort()
    left = sum(x[0] for x in rest)
    for tier in (window >> k for k in range(tiers)):
        # A tier takes the pieces over half its length, and shorter ones only to fill gaps.
        while left >= tier and rest and (rest[-1][0] > tier // 2 or tier == window >> tiers - 1):
            gap, sequence = tier, []
            while gap:
                at = bisect_right(rest, (gap, float("inf"), 0))
                length, document, start = rest.pop(at - 1 if at else 0)
                if length > gap:
                    insort(rest, (length - gap, document, start + gap))
                    length = gap
                sequence.append((length, document, start))
                gap -= length
            sequences.append((tier, sequence))
            left -= tier
    if last and rest:
        sequences.append((window, rest))
        rest = []
    return sequences, rest


def balanced(costs: list[int], size: int) -> list[int]:
    """A group number for each cost: groups of about ``size`` members, dealt back and forth from the dearest."""
    groups = -(-len(costs) // size)
    out = [0] * len(costs)
    for rank, k in enumerate(sorted(range(len(costs)), key=lambda k: (-costs[k], k))):
        turn, at = divmod(rank, groups)
        out[k] = groups - 1 - at if turn % 2 else at
    return out


def _packer(path: str, end_id: int, window: int, tiers: int, step: int, buffer: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path, end_id)
        held: dict[int, list] = {}  # row number: doc_id, ids
        waiting: list[tuple[int, int, int]] = []
        row = tokens = made = groups = 0
        base = TaskContext.get().partitionId() << 36

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, waiting, made, groups, tokens
            sequences, waiting = fill(waiting, window, tiers, last)
            group = [0] * len(sequences)
            for tier in sorted({t for t, _ in sequences}, reverse=True):
                own = [k for k, (t, _) in enumerate(sequences) if t == tier]
                costs = [sum(n * n for n, _, _ in sequences[k][1]) for k in own]
                for k, g in zip(own, balanced(costs, step * window // tier)):
                    group[k] = base + groups + g
                groups += -(-len(own) // (step * window // tier))
            rows = []
            for (tier, sequence), g in zip(sequences, group):
                at = 0
                for length, document, start in sequence:
                    doc_id, ids = held[document]
                    rows.append((doc_id, start, length, len(ids), base + made, at, tier, g, ids[start:start + length]))
                    at += length
                made += 1
            kept = {document for _, document, _ in waiting}
            held = {d: (held[d][0], held[d][1].copy()) for d in kept}  # a copy doesn't hold on to its neighbours
            tokens = sum(x[0] for x in waiting)
            for k in range(0, len(rows), 1024):
                *columns, ids = zip(*rows[k:k + 1024])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns] + [pa.array([x.tobytes() for x in ids], pa.binary())],
                    [c.split()[0] for c in OUT.split(", ")])

        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).fill_null(b"").cast(pa.large_string(), safe=False)
            for first, last in runs(texts, 1 << 21):
                some = slice(first, last)
                for doc_id, ids in zip(batch.column(0)[some].to_pylist(), words.texts(texts[some])):
                    held[row] = (doc_id, ids)
                    waiting.append((len(ids), row, 0))
                    row, tokens = row + 1, tokens + len(ids)
                    if tokens >= buffer:
                        yield from flush(False)
            del batch, texts
            pa.default_memory_pool().release_unused()  # before the next batch arrives
        yield from flush(True)
        pa.default_memory_pool().release_unused()  # the process stays for later tasks
    return run


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = 1,
         window: int = WINDOW, tiers: int = TIERS, step: int = 16, buffer: int = 4_000_000) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence, and its ids.

    ``token_ids`` holds little-endian unsigned 32-bit ids; a document's last one is ``end_id``.  A
    NULL text is empty and still has that id; ids may repeat or be NULL, each row is a document.
    A sequence is as long as its ``tier``; only the last of each task is shorter and needs padding.
    ``step_group`` joins sequences of one tier, about ``step`` windows of tokens, for one training step.
    ``tokenizer`` is a tokenizer file whose tokens end at blanks, by default the word vocabulary in
    the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    slim = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return slim.mapInArrow(_packer(path, end_id, window, tiers, step, buffer), OUT)
