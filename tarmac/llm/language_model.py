"""Scores of documents under a backoff word model learned from the corpus.

The model is a weighted automaton.  Its root holds a smoothed probability for every word; the
state of a word holds an arc for every word seen after it and a failure arc back to the root.  A
text is read once from left to right: the state is the word read last, and the log-probabilities
of the arcs taken add up.

Neither the automaton nor its counts ever lie in one place.  Documents are dealt into blocks of
bounded size; each block asks for the counts of its own words and word pairs, key by key over the
cluster, and gets back what other blocks add to its own counts.  So it holds exactly the part of the
automaton that its texts can reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import mix, word_hashes

BLOCK_BYTES = 16 << 20
END = np.uint64(0x5851F42D4C957F2D)
START = np.uint64(0x14057B7EF767814F)
DISCOUNT = 0.5
BACKOFF = 0.7
MESSAGE = "shard long, block long, pairs boolean, keys binary, counts binary"
ANSWER = "block long, shard long, pairs boolean, steps binary, totals binary"
#: Bytes of a key that a message holds.  The shard tells a pair's first bits, so two pairs of one shard are
#: taken for each other about once in 10 ** 7 shards' keys; words are told apart by all 64 bits.
KEY_BYTES = {False: 8, True: 6}
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like ``word_hashes``, with the end token after each row's words."""
    for first, words, at in word_hashes(texts):
        tokens = np.insert(words, at[1:], END)
        yield first, tokens, at + np.arange(len(at))


def _all_tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts = [x for chunk in table.column("text").chunks for x in _tokens(chunk)]
    tokens = np.concatenate([p[1] for p in parts])
    return tokens, np.concatenate([np.diff(p[2]) for p in parts])


def _reached(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list]:
    """Tokens, tokens per row, and for words and pairs: distinct keys, each token's key, own training counts."""
    tokens, lengths = _all_tokens(table)
    starts = np.cumsum(lengths) - lengths
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[starts] = START
    train = np.repeat(~table.column("held_out").to_numpy(zero_copy_only=False).astype(bool), lengths)
    kinds = []
    for keys in (tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)):
        distinct, which = np.unique(keys, return_inverse=True)
        kinds.append([distinct, which, np.bincount(which, weights=train, minlength=len(distinct)).astype(np.int64)])
    return tokens, lengths, kinds


def _shards(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that sorted keys fall into, and where each begins."""
    shard = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    return np.unique(shard, return_index=True)


def _messages(kinds: list, block: int, shards: int) -> pa.Table:
    """The keys of each shard, in order, with their counts."""
    rows = []
    for pairs, (keys, _, counts) in enumerate(kinds):
        size = KEY_BYTES[bool(pairs)]
        found, cuts = _shards(keys, shards)
        for shard, a, b in zip(found.tolist(), cuts, [*cuts[1:], len(keys)]):
            rows.append((shard, block, bool(pairs), keys[a:b].view(np.uint8).reshape(-1, 8)[:, :size].tobytes(),
                         counts[a:b].astype("<u4").tobytes()))
    names = [x.split()[0] for x in MESSAGE.split(", ")]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [[]] * 5, pa.schema(zip(names, types)))


def _merged(messages: pa.Table, pairs: bool) -> tuple:
    """All keys of a shard in order, their counts, blocks and places in the messages, and the totals of equal keys."""
    own = messages.filter(pc.equal(messages.column("pairs"), pairs))
    counts = [np.frombuffer(x, "<u4") for x in own.column("counts").to_pylist()]
    if not counts:
        return (np.zeros(0, np.int64),) * 5
    sizes = [len(c) for c in counts]
    keys = np.zeros((sum(sizes), 8), np.uint8)
    size = KEY_BYTES[pairs]
    keys[:, :size] = np.frombuffer(b"".join(own.column("keys").to_pylist()), np.uint8).reshape(-1, size)
    keys = keys.view(np.uint64).ravel()
    order = np.argsort(keys)
    keys, counts = keys[order], np.concatenate(counts).astype(np.int64)[order]
    block = np.repeat(own.column("block").to_numpy(), sizes)[order]
    place = np.concatenate([np.arange(n) for n in sizes])[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    totals = np.repeat(np.add.reduceat(counts, starts), np.diff([*starts, len(keys)]))
    return keys, counts, block, place, totals


def _answer(key: tuple, messages: pa.Table) -> pa.Table:
    """For every block the totals of those of its keys that other blocks have counted too, by their place."""
    rows = []
    for pairs in (False, True):
        _, counts, block, place, totals = _merged(messages, pairs)
        more = np.flatnonzero(totals != counts)
        more = more[np.lexsort((place[more], block[more]))]
        cuts = np.flatnonzero(np.diff(block[more], prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(more)]):
            part = more[a:b]
            rows.append((int(block[part[0]]), key[0].as_py(), pairs, np.diff(place[part], prepend=0).astype("<u4").tobytes(),
                         totals[part].astype("<i8").tobytes()))
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
    return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                    [x.split()[0] for x in ANSWER.split(", ")])


def _size(key: tuple, messages: pa.Table) -> pa.Table:
    keys, counts, _, _, totals = _merged(messages, False)
    return pa.table({"total": [int(counts.sum())], "known": [len(np.unique(keys[totals > 0]))]})


def _scorer(n: int, v: int, shards: int):
    def run(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.table({c.split()[0]: [] for c in SCORES.split(", ")})
        tokens, lengths, kinds = _reached(docs)
        begins = [dict(zip(*(x.tolist() for x in _shards(distinct, shards)))) for distinct, _, _ in kinds]
        for shard, pairs, steps, totals in zip(*(answers.column(c).to_pylist() for c in ("shard", "pairs", "steps", "totals"))):
            place = begins[pairs][shard] + np.cumsum(np.frombuffer(steps, "<u4"), dtype=np.int64)
            kinds[pairs][2][place] = np.frombuffer(totals, "<i8")
        (_, word, count), (_, pair, together) = kinds
        count, together = count[word], together[pair]
        starts = np.cumsum(lengths) - lengths
        # How often the state was left in training: as often as its word occurred, or as texts began.
        state = np.empty_like(count)
        state[1:] = count[:-1]
        state[starts] = count[starts + lengths - 1]
        root = np.where(count > 0, (count - DISCOUNT) / max(n, 1), DISCOUNT * v / max(n, 1) if n else 1.0)
        arc = np.where(state > 0, BACKOFF * root + (1 - BACKOFF) * together / np.maximum(state, 1), root)
        total = lambda x: np.add.reduceat(x, starts)
        return pa.table({
            "doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"), "n_tokens": lengths,
            "n_known": total((count > 0).astype(np.int64)), "train_tokens": np.full(len(lengths), n),
            "base_score": total(np.log10((count + 1) / (n + v + 1))), "score": total(np.log10(arc))})
    return run


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept out of training: by the CRC-32 of its id, so the same in every run."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def score(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of scores per input row; every document counts, a NULL text as empty.

    Tokens are lower-cased words and one end token.  ``base_score`` is the log10 probability under
    add-one word frequencies, ``score`` that of the automaton; both spread their probability over the
    known words and one unknown word.  ``n_known`` counts the tokens seen in training.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    size = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((size + 1) / BLOCK_BYTES)
    slim = slim.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(parts: list) -> list:
            keys, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return [(keys, np.bincount(which, weights=np.concatenate([c for _, c in parts])).astype(np.int64))]

        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in batches:
            train = batch.filter(pc.invert(batch.column("held_out")))
            for _, tokens, _ in _tokens(train.column("text")):
                parts.append(np.unique(tokens, return_counts=True))
                if sum(len(k) for k, _ in parts[1:]) > max(1 << 20, len(parts[0][0])):
                    parts = merged(parts)
        [(keys, counts)] = merged(parts)
        yield from _messages([(keys, None, counts)], 0, blocks).to_batches()

    def asked(key: tuple, docs: pa.Table) -> pa.Table:
        return _messages(_reached(docs)[2], key[0].as_py(), blocks)

    n, v = (slim.select("text", "held_out").mapInArrow(words_of, MESSAGE).groupBy("shard")
            .applyInArrow(_size, "total long, known long").agg(F.sum("total"), F.sum("known")).first())
    answers = (slim.groupBy("block").applyInArrow(asked, MESSAGE).groupBy("shard")
               .applyInArrow(_answer, ANSWER))
    return slim.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scorer(n or 0, v or 0, blocks), SCORES)
