"""Credentials in text: known formats, and formats inferred from the credentials found.

Strings that match a known format are labelled credentials.  For each kind, a prefix tree over the
character classes of a bounded sample is turned into a probabilistic automaton by merging states
whose futures are statistically alike.  Every other key-like string is then scored by how likely the
automata are to produce it, and those as likely as the labelled ones are reported as well.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialize, new_work_dir

#: Known formats in reporting order: pattern, the group that holds the secret, its least length.
FORMATS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
_LONG_HEX = re.compile(r"[0-9a-f]{24}")
_KEY_LIKE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"
CLASSES = {**{c: "0" for c in "0123456789"}, **{c: "a" for c in "abcdef"}, **{c: "z" for c in "ghijklmnopqrstuvwxyz"},
           **{c: "A" for c in "ABCDEF"}, **{c: "Z" for c in "GHIJKLMNOPQRSTUVWXYZ"}}
WIDTH = {"0": 10, "a": 6, "z": 20, "A": 6, "Z": 20}
UNSEEN = 1e-4


def known_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, secret) of all known formats, by start and then by kind; the end is excluded."""
    spans = []
    for rank, (kind, (pattern, group, least)) in enumerate(FORMATS.items()):
        if kind == "hex" and not _LONG_HEX.search(text):
            continue
        spans += [(m.start(), m.end(), rank, kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind, value) for start, end, _, kind, value in sorted(spans)]


def key_like(text: str, spans: list) -> list[tuple[int, int, str, str]]:
    """Unbroken strings of 16 key characters or more with a digit and a letter, outside ``spans``."""
    out = []
    for m in _KEY_LIKE.finditer(text):
        value = m[0]
        if (not value.isalpha() and any(map(str.isdigit, value)) and any(map(str.isalpha, value))
                and not any(s[0] < m.end() and m.start() < s[1] for s in spans)):
            out.append((m.start(), m.end(), "format", value))
    return out


class Automaton:
    """A probabilistic automaton over character classes, learned by merging prefix-tree states."""

    def __init__(self, values: list[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [defaultdict(int)]  # by class; "" counts the ends
        for value in values:
            state = 0
            for c in value:
                c = CLASSES.get(c, c)
                self.count[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append(defaultdict(int))
                state = self.next[state][c]
            self.count[state][""] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        settled, open_ = [0], [(0, c) for c in sorted(self.next[0])]
        while open_:
            parent, c = open_.pop(0)
            state = self.next[parent][c]
            if state in settled:
                continue
            same = next((s for s in settled if self._alike(s, state)), None)
            if same is None:
                settled.append(state)
                open_ += [(state, x) for x in sorted(self.next[state])]
            else:
                self.next[parent][c] = same
                self._fold(same, state)
                open_ += [(s, x) for s in settled for x in sorted(self.next[s])
                          if self.next[s][x] not in settled and (s, x) not in open_]
        self.cut = 0.0
        scores = sorted(map(self.score, values))
        self.cut = scores[len(scores) // 100] if scores else math.inf

    def _alike(self, a: int, b: int) -> bool:
        """Whether both states continue with the same frequencies, by Hoeffding's bound, at every depth."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if n and m:
                limit = self.bound * (n ** -0.5 + m ** -0.5)
                if any(abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > limit
                       for c in {*self.count[a], *self.count[b]}):
                    return False
                waiting += [(self.next[a][c], self.next[b][c]) for c in self.next[b] if c in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Adds a subtree's counts to the automaton, taking over the branches that it lacks."""
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            for c, n in self.count[state].items():
                self.count[into][c] += n
            for c, child in self.next[state].items():
                if c in self.next[into]:
                    waiting.append((self.next[into][c], child))
                else:
                    self.next[into][c] = child

    def score(self, value: str) -> float:
        """Mean log2 probability of a character; classes never seen in a state cost ``UNSEEN``."""
        state, total = 0, 0.0
        for c in value:
            c = CLASSES.get(c, c)
            seen = self.count[state]
            n = sum(seen.values())
            total += math.log2(max(seen.get(c, 0) / n if n else 0, UNSEEN) / WIDTH.get(c, 1))
            state = self.next[state].get(c, 0)
        return total / max(1, len(value))

    def accepts(self, value: str) -> bool:
        return self.score(value) >= self.cut


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("start", "end", "kind", "value")
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            known = [known_spans(t or "") for t in part.column(1).to_pylist()]
            other = [key_like(t or "", k) for t, k in zip(part.column(1).to_pylist(), known)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                                       ("value", pa.string())]))
            spans = [pa.array([[dict(zip(names, s)) for s in row] for row in rows], kind) for rows in (known, other)]
            yield pa.RecordBatch.from_arrays([part.column(0), *spans], ["doc_id", "known", "candidates"])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = 1000) -> DataFrame:
    """``doc_id``, ``known`` and ``inferred`` for every row: spans (start, end, kind, value) in code points.

    The automata learn from the ``sample`` distinct credentials of each kind whose hashes are smallest;
    everything else covers all rows.  A NULL text has no spans; rows with equal or NULL ids stay apart.
    """
    slim = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    found = materialize(slim.mapInArrow(_scan, f"doc_id long, known {SPANS}, candidates {SPANS}"),
                        new_work_dir(docs.sparkSession, "secrets") + "/found")
    labelled = found.select(F.explode("known").alias("s")).select("s.kind", "s.value").distinct()
    automata = []
    for kind in FORMATS:
        rows = (labelled.where(F.col("kind") == kind).select("value", F.xxhash64("value").alias("key"))
                .orderBy("key", "value").limit(sample).collect())
        if rows:
            automata.append(Automaton([r.value for r in rows]))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [[s for s in row if any(a.accepts(s["value"]) for a in automata)]
                    for row in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(kept, batch.schema.field(2).type)],
                                             ["doc_id", "known", "inferred"])
    return found.mapInArrow(judged, f"doc_id long, known {SPANS}, inferred {SPANS}")
