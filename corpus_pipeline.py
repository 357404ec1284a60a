"""From stored documents to packed training sequences.

Each stage reads what the one before it kept: poor documents go, lines common on their source go, one
document of each group of near-duplicates stays, documents with benchmark items go, and the rest is
packed.  Every stage's result is written to the shared scratch folder before the next one reads it, so
a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import boilerplate, decontamination, near_duplicates, packing, quality
from tarmac.session import materialize, new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return boilerplate.drop_common_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents, with their token ids."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES[:-1]):
        docs = materialize(stage(spark, docs, folder), f"{work}/{k}")
    return STAGES[-1][1](spark, docs, folder)
