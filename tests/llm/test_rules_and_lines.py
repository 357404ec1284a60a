import re
from collections import Counter

from pyspark.sql import functions as F

from tarmac.llm import boilerplate, decontamination, quality

from .samples import documents, frame, odd_rows, prose


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measurements_match_plain_python(spark):
    texts = ["a b c a b c d", "x x x x x", "a b c d a b c\na b\na b", "# * | <b> &", prose(2, 80) + " " + prose(2, 80)]
    rows = odd_rows() + [(20 + k, t, "s", "", "", "") for k, t in enumerate(texts)]
    got = quality.ledger(frame(spark, rows)).select(
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:] == _measures(r.text)


def test_policies_and_ablations_read_the_ledger(spark):
    docs = documents(spark, [prose(1, 100), "short", "# " * 60, prose(3, 90).upper(), prose(4, 60)])
    entries = quality.ledger(docs)
    kept = {r.doc_id for r in entries.where(quality.passes(F.col("failed_rules"))).collect()}
    assert kept == {0, 4} == {r.doc_id for r in quality.keep_good(docs).collect()}
    assert quality.keep_good(docs).columns == docs.columns
    for r in quality.ablations(entries).collect():
        bit = 1 << next(x.bit for x in quality.RULES if x.name == r.rule)
        masks = [e.failed_rules for e in entries.collect()]
        assert (r.failing, r.rejected_by_it_alone) == (sum(m & bit > 0 for m in masks), sum(m == bit for m in masks))


def test_common_lines_go_per_site(spark):
    rows = [(k, f"Menu\nbody {k}\n\n Menu ", "big", "a", "b", "c") for k in range(20)]
    rows += [(100 + k, f"Menu\nbody {k}", "small", "a", "b", "c") for k in range(3)] + odd_rows()
    docs = frame(spark, rows)
    got = {(r.doc_id, r.source): r.text for r in boilerplate.drop_common_lines(docs).collect()}
    assert got[(7, "big")] == "body 7\n" and got[(101, "small")] == "Menu\nbody 1"  # three pages are too few to judge
    out = boilerplate.drop_common_lines(docs)
    assert out.columns == docs.columns and out.count() == len(rows)
    assert boilerplate.drop_common_lines(docs.limit(0)).count() == 0


def test_contained_items_match_shingle_sets(spark):
    items = [prose(50 + k, 12 + 9 * k) for k in range(6)] + ["too short", None, ""]
    texts = [prose(1, 400) + " " + items[k % 6] + " " + prose(2, 300) for k in range(8)] + [prose(9, 500), items[2]]
    half = items[5].split(" ")
    texts.append(prose(3, 100) + " " + " ".join(half[:len(half) // 2]))
    texts += [prose(4, 50) + " too short " + prose(5, 50), "too", "too very short"]  # an item of two words is found whole
    long_item = prose(77, 300).split(" ")  # larger than its signature
    items.append(" ".join(long_item))
    texts += [" ".join(long_item[:share]) for share in (290, 250, 243, 235, 100)]
    docs = frame(spark, odd_rows() + [(20 + k, t.upper(), "s", "", "", "") for k, t in enumerate(texts)])
    bench = spark.createDataFrame([(k, t) for k, t in enumerate(items)] + [(0, items[0])], "item_id long, text string")
    listed = lambda t: (t or "").lower().split()
    sets = lambda t, n: {tuple(w[k:k + n]) for w in [listed(t)] for k in range(len(w) - n + 1)} if n else set()
    size = lambda t: min(len(listed(t)), 5)
    want = {(r.doc_id, k) for r in docs.collect() for k, t in enumerate(items)
            if size(t) and len(sets(t, size(t)) & sets(r.text, size(t))) >= 0.8 * len(sets(t, size(t)))}
    got = [(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, bench).collect()]
    assert len(want) > 8 and set(got) == want and len(got) == len(want)
    left = decontamination.drop_contaminated(docs, bench)
    assert left.columns == docs.columns and left.count() == docs.count() - len({d for d, _ in want})
