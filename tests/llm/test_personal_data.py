"""Personal data against plain regular expressions.  All identifiers here are made up for the test."""

import random
import re
import time

from pyspark.sql import functions as F

from tarmac.llm import personal_data

from .samples import documents, prose

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


def test_known_formats_equal_plain_expressions(spark):
    r = random.Random(4)
    pieces = ["a.b@c-d.ef", "@x.y", "1.2.3.4", "999.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0000",
              "+44 20 7946 0000 1", "é", "漢", ".", "-", " ", "  ", "\n", "7", "a@b@c.d", "0 0 0 0 0 0 0 0 0 0 0 0 0", "x@y..z", "+", "00"]
    texts = ["".join(r.choice(pieces) for _ in range(r.randrange(60))) for _ in range(400)] + [None, ""]
    got = {row.doc_id: row.known for row in personal_data.find_personal_data(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[k]] == plain_spans(text), text


def test_identifiers_of_new_formats_are_found_by_their_context(spark):
    """Planted customer numbers follow the words that introduce phone numbers; other numbers follow other words."""
    long = "unusuallylongintroductorywords" * 2
    known = [f"{prose(k, 20)} {long} reach me at +1 555 010 {k:04d} today" for k in range(40)]
    planted = [f"{prose(k, 20)} {long} reach me at ZX-{k:02d}-77{k:03d} today" for k in range(12)]
    clean = [f"{prose(k, 20)} the total was 88{k:03d}99 apples" for k in range(30)]
    rows = personal_data.find_personal_data(documents(spark, known + planted + clean)).collect()
    found = {row.doc_id: [s.value for s in row.discovered] for row in rows}
    assert all(found[40 + k] == [f"ZX-{k:02d}-77{k:03d}"] for k in range(12))
    assert not any(found[k] for k in found if not 40 <= k < 52)


def test_a_hundred_thousand_numbers_in_one_text(spark):
    text = "card 4111 1111 1111 1111, " + ", ".join(str(10_000 + k) for k in range(100_000))
    began = time.time()
    row, = personal_data.find_personal_data(documents(spark, [text])).collect()
    assert [(s.kind, s.start, s.end) for s in row.known] == [("card", 5, 24)] and time.time() - began < 60


def test_running_sums(spark):
    rows = spark.range(1, 300).select(F.transform(F.sequence(F.lit(1), "id"), lambda x: (x * x % 7).cast("int")).alias("x"))
    for row in rows.select("x", personal_data.running_sums(F.col("x")).alias("sums")).collect():
        assert row.sums == [sum(row.x[:k + 1]) for k in range(len(row.x))]


def test_no_documents(spark):
    assert personal_data.find_personal_data(documents(spark, ["a"]).limit(0)).count() == 0
