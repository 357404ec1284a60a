import math
import re
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import ranked_search

from .samples import changed, documents, frame, odd_rows, prose


def terms_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def ranked(docs, items, k=10):
    """Every document's score for every item, sorted."""
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        found = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms_of(text)) if c[t])
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return out


def as_rows(frame):
    return sorted(map(tuple, frame.select("item_id", "rank", "doc_id", "score").collect()), key=repr)


@pytest.mark.parametrize("columns", [32, 1 << 17])
def test_equals_all_scores(spark, monkeypatch, columns):
    """Copies make ties; grids of any size give the same ranks."""
    monkeypatch.setattr(ranked_search, "COLUMNS", columns)
    texts = [prose(k % 40, 5 + 3 * k) for k in range(150)] + ["Été_42 ÉTÉ ab-cd"] * 15
    items = [(k, changed(prose(k, 20), k, 5)) for k in range(12)] + [(90, "été Ab 42"), (91, "nowhere"), (92, None), (93, "")]
    given = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(ranked(list(enumerate(texts)), items), key=repr)
    assert as_rows(ranked_search.ranked_documents(documents(spark, texts), given)) == want
    monkeypatch.setattr(ranked_search, "LOT", 300)  # the same in several lots
    assert as_rows(ranked_search.ranked_documents(documents(spark, texts), given)) == want


def test_odd_and_missing_rows(spark):
    items = [(1, "one"), (1, "two"), (None, "words"), (2, "id")]
    given = spark.createDataFrame(items, "item_id long, text string")
    docs = [(r[0], r[1]) for r in odd_rows()]
    want = ranked(docs, [(1, "one two"), (None, "words"), (2, "id")])
    assert as_rows(ranked_search.ranked_documents(frame(spark, odd_rows()), given)) == sorted(want, key=repr)
    assert ranked_search.ranked_documents(frame(spark, odd_rows()).limit(0), given).count() == 0
    assert ranked_search.ranked_documents(frame(spark, odd_rows()), given.limit(0)).count() == 0


def test_cells_find_the_best_columns():
    r = np.random.default_rng(1)
    for _ in range(40):
        grid = r.integers(0, 5, r.integers(1, 50, 2)) * (r.random() < r.random())
        rows, columns = np.nonzero(grid)
        if len(rows):
            own = np.unique(rows)[:4]
            weights = r.integers(1, 4, len(own))
            sums = weights @ grid[own]
            order = [c for c in np.lexsort((np.arange(len(sums)), -sums))[:10] if sums[c] > 0]
            found, best = ranked_search.Treap(rows, columns, grid[rows, columns]).best(own, weights, 10, 3)
            assert found.tolist() == order and best.tolist() == sums[order].tolist()
