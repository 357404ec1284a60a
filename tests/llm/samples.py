"""Small made-up documents for the tests: words drawn at random, with planted copies and odd rows."""

import random

SCHEMA = "doc_id long, text string, source string, row string, n_words string, lines string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice("abcdefgh") + r.choice("aeiou") + r.choice("lmnrst") + str(r.randrange(30)) for _ in range(n))


def changed(text, seed, n):
    words = text.split(" ")
    r = random.Random(seed)
    for k in r.sample(range(len(words)), n):
        words[k] = f"new{seed}x{k}"
    return " ".join(words)


def odd_rows():
    """NULLs, empty and blank texts, repeated rows, and columns named like the library's own."""
    texts = [None, "", " \n\t ", "one", "one", "two words", "é" * 3 + " ü", prose(1, 3000)]
    rows = [(k, t, None if k % 2 else "site", "x", "y", None) for k, t in enumerate(texts)]
    return rows + [(None, "no id", None, None, None, None), (3, "one", None, "x", "y", None)]


def frame(spark, rows, partitions=3):
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def documents(spark, texts):
    return frame(spark, [(k, t, "site", "x", "y", "z") for k, t in enumerate(texts)])
