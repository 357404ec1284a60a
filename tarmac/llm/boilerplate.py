"""Boilerplate lines, found by how many of a site's pages carry them.

A line is boilerplate on a site when more than ``ratio`` of the site's pages contain it.  Of the
lines on a page, at most (mean lines per page) / ``ratio`` can be that common, so the list per
site stays short however large the site is, and is joined to the pages as one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.columns import BLANKS, packed, unpacked
from tarmac.session import materialize, new_work_dir


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def common_lines(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.1,
                 min_pages: int = 5) -> DataFrame:
    """Per site the hashes of its boilerplate lines, as ``site`` and ``lines``.

    Lines are compared without surrounding blanks; blank lines never count.  A line must be on
    ``min_pages`` pages at least, so that a site of a few pages keeps its text.  Rows without a
    site form one site of their own.
    """
    slim = pages.select(F.col(f"`{site}`").alias("site"), F.col(f"`{text}`").alias("text"))
    keys = F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""), _line_key))
    counts = (slim.select("site", F.explode(keys).alias("line")).groupBy("site", "line")
              .agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages))
    totals = slim.groupBy(F.col("site").alias("of")).agg(F.count(F.lit(1)).alias("total"))
    return (counts.join(totals, F.col("site").eqNullSafe(F.col("of")))
            .where(F.col("pages") > F.col("total") * ratio)
            .groupBy("site").agg(F.sort_array(F.collect_list("line")).alias("lines")))


def drop_common_lines(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.1,
                      min_pages: int = 5, report: bool = False) -> DataFrame:
    """Every page with its site's boilerplate lines removed from ``text``.

    All rows stay, also those left without text; a NULL text stays NULL.  ``report`` adds
    ``lines_dropped``.  The short lists are written first, so that Spark knows their true size
    when it chooses between broadcasting them and shuffling the pages.
    """
    common = materialize(common_lines(pages, site, text, ratio, min_pages),
                         new_work_dir(pages.sparkSession, "common-lines") + "/lines")
    lines = F.split(F.col("row")[text], "\n")
    left = F.filter(lines, lambda x: (F.btrim(x, F.lit(BLANKS)) == "") | ~F.array_contains("lines", _line_key(x)))
    joined = (pages.select(packed(pages)).join(common, F.col("row")[site].eqNullSafe(F.col("site")), "left")
              .select("row", "lines", F.when(F.col("lines").isNotNull(), left).alias("left")))
    new = {text: F.when(F.col("left").isNull(), F.col("row")[text]).otherwise(F.array_join("left", "\n"))}
    if report:
        new["lines_dropped"] = F.coalesce(F.size(lines) - F.size("left"), F.lit(0)).cast("long")
    return joined.select(*unpacked(pages, **new))
