"""Column helpers for text: words, shingles and carrying an input row through a join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[ \x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it.

    Spark may inline an expression into a lambda that runs once per array element; a lambda
    variable can't be inlined, so long arrays stay linear.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of non-blank characters (blanks are the space and U+0009 to U+000D); NULL: none."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)),
               lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, BLANK_RUN)))


def shingles(word_list: Column, n: int) -> Column:
    """64-bit hashes of all runs of ``n`` words, in order; none for fewer words."""
    return let(word_list, lambda w: F.when(F.size(w) < n, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(w) - n),
                    lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)]))))


def packed(docs: DataFrame, name: str = "row") -> Column:
    """The whole input row as one struct, so that no column of the caller can clash with ours."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(name)


def unpacked(docs: DataFrame, name: str = "row", **new: Column) -> list[Column]:
    """The input's columns again, with those in ``new`` replaced or added at the end."""
    kept = [new.pop(c).alias(c) if c in new else F.col(name)[c].alias(c) for c in docs.columns]
    return kept + [v.alias(k) for k, v in new.items()]
