import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import byte_tokens

from .samples import documents, frame, odd_rows, prose

#: Made-up texts that are awkward to split: contractions, joined signs, blanks of every kind, no blanks.
AWKWARD = [None, "", " ", "It's 12's  x\n\n y\t", "漢字かな交じり文" * 9000, "\x1c \x85 a　b " * 9000, prose(3, 30_000) + "  ",
           "é '", "👩‍👩‍👧 " * 8000, "don't'" * 20_000]


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark):
    ranks = byte_tokens.default_ranks()
    ids = documents(spark, AWKWARD).select("doc_id", byte_tokens.token_ids(F.col("text")).alias("ids"))
    rows = ids.select("*", byte_tokens.token_bytes(F.col("ids")).alias("bytes")).collect()
    assert len(rows) == len(AWKWARD)
    for row in rows:
        text = AWKWARD[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == byte_tokens.encoding(ranks).encode_ordinary(text)
        assert row.bytes == text.encode()


@pytest.mark.parametrize("tail", ["", "x", "\n", "　!"])
def test_long_runs_of_blanks(tail):
    """The library can't split a million blanks; the parts agree with it where it can."""
    ranks = byte_tokens.default_ranks()
    short = "a " + " \n" * 40_000 + tail
    assert byte_tokens.encode(ranks, short) == np.array(byte_tokens.encoding(ranks).encode_ordinary(short), "<u4").tobytes()
    long = "a" + " " * 2_000_000 + tail
    ids = np.frombuffer(byte_tokens.encode(ranks, long), "<u4").tolist()
    assert byte_tokens.encoding(ranks).decode_bytes(ids) == long.encode()


def test_odd_and_missing_rows(spark):
    odd = frame(spark, odd_rows())
    assert odd.select(byte_tokens.token_ids(F.col("text")).alias("ids")).where("ids IS NOT NULL").count() == len(odd_rows())
    assert odd.limit(0).select(byte_tokens.token_ids(F.col("text"))).count() == 0


def test_job_gives_digests(spark, sf01):
    from tarmac.llm import jobs
    text = spark.read.parquet(f"{sf01}/documents.parquet").where("doc_id = 7").first().text or ""
    row = jobs.byte_token_digests(spark, sf01).where("doc_id = 7").first()
    ids = np.array(byte_tokens.encoding(byte_tokens.default_ranks()).encode_ordinary(text), "<u4")
    assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
