import math
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tarmac.llm import chat, language_model, packing, personal_data, secrets

from .samples import documents, frame, odd_rows, prose


def test_packed_ids_round_trip(spark):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    rows = odd_rows() + [(20 + k, prose(k, 37 * k) + " It's ΑΣ é!", "", "", "", "") for k in range(40)]
    docs = frame(spark, rows, 1)
    pieces = packing.pack(docs, buffer=20_000).collect()
    by_id, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_id[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length, p.tier))
    for doc_id, text, *_ in rows[10:]:
        ids = b"".join(bytes(p.token_ids) for p in sorted(by_id[doc_id], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == encode(text, add_special_tokens=False).ids + [1]
    short = 0
    for parts in sequences.values():
        at = 0
        for offset, length, tier in sorted(parts):
            assert offset == at
            at += length
        short += at != tier
    assert short <= 1 and packing.pack(docs.limit(0)).count() == 0
    assert sum(p.length for p in pieces if p.doc_id is None) > 1


def test_words_are_held_compactly_and_forgotten():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [" ".join(f"W{k}x{j}" for j in range(1000)) + " again" for k in range(50)] + ["", " again "]
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    words = packing.WordIds(path, 1)
    assert sum(1 for _ in words.texts(pa.array(texts, pa.large_string()))) == 52
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 50_000 * 60
    few = packing.WordIds(path, 1, most=1500)
    for text in texts + texts[:3]:
        got = next(few.texts(pa.array([text], pa.large_string()))).tolist()
        assert got == few.tokenizer.encode(text, add_special_tokens=False).ids + [1] and len(few.words) < 4000


def test_step_groups_are_balanced():
    costs = [k * k for k in range(64)]
    groups = packing.balanced(costs, 16)
    sums = [sum(c for c, g in zip(costs, groups) if g == x) for x in range(4)]
    assert Counter(groups) == {k: 16 for k in range(4)} and max(sums) < 1.1 * min(sums)


def test_scores_match_counts_and_sum_to_one(spark):
    texts = [prose(k % 7, 40) for k in range(60)] + ["", None, "unheard of"]
    got = {r.doc_id: r for r in language_model.score(documents(spark, texts)).collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    held = [zlib.crc32(str(k).encode()) % 7 == 2 for k in range(len(texts))]
    count = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    pairs = Counter(p for t, h in zip(tokens, held) if not h for p in zip(["<s>", *t], t))
    n, v = sum(count.values()), len(count)
    state = {**count, "<s>": count[None]}
    root = lambda w: (count[w] - 0.5) / n if count[w] else 0.5 * v / n
    arc = lambda u, w: 0.7 * root(w) + 0.3 * pairs[u, w] / state[u] if state.get(u) else root(w)
    for k, t in enumerate(tokens):
        assert (got[k].held_out, got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (
            held[k], len(t), sum(count[w] > 0 for w in t), n)
        assert math.isclose(got[k].base_score, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in t))
        assert math.isclose(got[k].score, sum(math.log10(arc(u, w)) for u, w in zip(["<s>", *t], t)))
    some = next(w for w in count if w)
    assert math.isclose(sum(arc(some, w) for w in [*count, "never seen"]), 1)
    assert language_model.score(frame(spark, odd_rows())).count() == len(odd_rows())
    assert language_model.score(documents(spark, ["a"]).limit(0)).count() == 0


def test_secrets_of_known_and_inferred_formats(spark):
    """All credentials here are made up for the test."""
    key = lambda k: re.sub("(.{4})", r"\1", "%040x" % (zlib.crc32(b"%d" % k) ** 5 % 16 ** 40))
    texts = [f"é Token: \"{key(k)}\" and AKIA{k:016d}" for k in range(60)]
    texts += ["secret=ab", f"see {key(99)[:23]} here", "a plainlongwordwithoutdigits 12345678901234567890", None]
    got = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert [(s.kind, s.start) for s in got[3].known] == [("assign", 2), ("hex", 10), ("access", 56)]
    assert not got[60].known and not got[62].inferred and got[63].known == []
    assert [texts[61][s.start:s.end] for s in got[61].inferred] == [key(99)[:23]]  # too short for the known format
    assert secrets.find_secrets(frame(spark, odd_rows())).count() == len(odd_rows())


def test_personal_data_by_format_and_context(spark):
    """All personal data here is made up for the test."""
    texts = [f"é please call me on +1 (555) 010-{k:04d} or a.b@x{k}.example.com." for k in range(5)]
    texts += ["please call me on 5550109999 now", "the sum of 5550109999 apples", "at 1.2.3.4 not 1.2.3.400",
              "card 4111 1111 1111 1111 not 4111 1111 1111 1112", None, "9 " * 4000, "a@" + "b." * 3000 + "c", "x" * 50000]
    got = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    spans = lambda k: [(s.kind, texts[k][s.start:s.end]) for s in got[k].known]
    assert spans(0) == [("email", "a.b@x0.example.com"), ("phone", "+1 (555) 010-0000")]
    assert [s.value for s in got[5].discovered] == ["5550109999"] and not got[6].discovered
    assert spans(7) == [("ip", "1.2.3.4")] and spans(8) == [("card", "4111 1111 1111 1111")]
    assert spans(11) == [("email", texts[11])] and got[9].known == got[12].known == []
    assert personal_data.find_personal_data(frame(spark, odd_rows())).count() == len(odd_rows())


def test_dialogues_are_rendered_for_every_participant(spark):
    """The dialogue is made up for the test."""
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Hello"), (1, 3, "ann", None),
             (None, None, None, "lost"), (2, 0, "ann", "alone")] + [(3, k, "ab"[k % 2], str(k)) for k in range(150)]
    out = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    rows = {(r.conv_id, r.participant, r.part): r for r in out}
    ann = rows[1, "ann", 0]
    assert ann.text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi <\\|end|><|end|>\n<|user bob|>\nHello<|end|>\n"
                        "<|assistant|>\n<|end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.learn] == ["Hi <\\|end|><|end|>\n", "<|end|>\n"]
    assert {k[:2] for k in rows} == {(1, "ann"), (1, "bob"), (None, "unknown"), (2, "ann"), (3, "a"), (3, "b")}
    messages = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("loose", F.lit("x"))
    parts = {(r.participant, r.part): r for r in chat.perspectives(messages, turns_per_part=40).where("conv_id = 3").collect()}
    assert len(parts) == 8 and chat.perspectives(messages.limit(0)).count() == 0
    for who in "ab":
        heads = {who: "<|assistant|>\n", "ab"[who == "a"]: f"<|user {'ab'[who == 'a']}|>\n"}
        whole = rows[3, who, 0]
        assert whole.text == "".join(heads["ab"[k % 2]] + f"{k}<|end|>\n" for k in range(150)) and whole.n_turns == 150
        assert [whole.text[s.start:s.end] for s in whole.learn] == [f"{k}<|end|>\n" for k in range(who == "b", 150, 2)]
        assert whole.text == "".join(parts[who, k].text for k in range(4))
