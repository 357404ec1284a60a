"""Byte-level BPE: texts to token ids and back, with a local file of token ranks.

Ids are kept as little-endian unsigned 32-bit integers in a binary column.  Any bytes have ids, so
decoding gives back exactly the text's UTF-8 bytes, also where a single token ends inside a character.

The tokenizer first splits a text into words, numbers, signs and blanks.  Long texts are handed over
in parts, cut where that split always has a boundary: between a character and a space after it.
Runs of thousands of blanks, which the splitting pattern can't match, are encoded by themselves.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are handed over at once, about.
PART = 1 << 16
_BLANKS = regex.compile(r"\p{White_Space}{4096,}")
_BOUNDARY = regex.compile(r"(?<=\P{White_Space})\x20")


@lru_cache(maxsize=4)
def encoding(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file (lines of a base64 token and its rank), read once per worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, most: int = PART) -> Iterator[tuple[bool, str]]:
    """The text in parts that can be encoded one by one; True marks a long run of blanks, one match of the pattern."""
    at = 0
    for run in _BLANKS.finditer(text) if len(text) > most else ():
        end = run.end() - (run.end() < len(text))  # the last blank belongs to what follows
        yield from _cut(text[at:run.start()], most)
        yield True, text[run.start():end]
        at = end
    yield from _cut(text[at:], most)


def _cut(text: str, most: int) -> Iterator[tuple[bool, str]]:
    at = 0
    while len(text) - at > most and (boundary := _BOUNDARY.search(text, at + most)):
        yield False, text[at:boundary.start()]
        at = boundary.start()
    yield False, text[at:]


def encode(path: str, text: str) -> bytes:
    """The ids of a whole text of any length."""
    return b"".join(np.array(encoding(path, r"\s+" if blank else PATTERN).encode_ordinary(part), "<u4").tobytes()
                    for blank, part in parts(text))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_ids(text: Column, ranks: str | None = None) -> Column:
    """The text's token ids as a binary column; a NULL text is empty and has none.

    ``ranks`` is the path of a rank file that every executor has, by default the one for many
    languages in the folder that TOKENIZER_DIR names.  Special tokens are ordinary text.
    """
    path = ranks or default_ranks()

    def run(texts: pa.Array) -> pa.Array:
        return pa.array((encode(path, (x.as_py() or b"").decode("utf-8", "replace")) for x in texts), pa.binary())
    # Marked so that Spark encodes once, however many columns are made from the ids.
    return F.arrow_udf(run, "binary").asNondeterministic()(text.cast("binary"))


def token_bytes(ids: Column, ranks: str | None = None) -> Column:
    """The bytes that token ids stand for, as a binary column; NULL has none."""
    path = ranks or default_ranks()

    def run(rows: pa.Array) -> pa.Array:
        tokenizer = encoding(path)
        return pa.array((tokenizer.decode_bytes(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in rows), pa.binary())
    return F.arrow_udf(run, "binary")(ids)
