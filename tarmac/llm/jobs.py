"""The operators applied to a folder of stored tables, one job of ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (boilerplate, byte_tokens, chat, decontamination, hard_negatives, language_model, near_duplicates,
                        packing, passages, personal_data, quality, ranked_search, secrets)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for every document."""
    entries = quality.ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(F.col("failed_rules"), "base-1")).alias("base_failed"),
        quality.passes(F.col("failed_rules"), "web-1").alias("kept"), "failed_rules")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are common on its source."""
    return boilerplate.drop_common_lines(_table(spark, folder, "documents"), report=True)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, 85 % shared."""
    return near_duplicates.duplicate_groups(_table(spark, folder, "documents"), n=3, least=0.85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "tier", "step_group")


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of byte-level tokens, with checksums of its ids and of the bytes they decode to."""
    ids = _table(spark, folder, "documents").select("doc_id", byte_tokens.token_ids(F.col("text")).alias("ids"))
    both = ids.select("doc_id", "ids", byte_tokens.token_bytes(F.col("ids")).alias("bytes"))
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of six sevenths of them."""
    return language_model.score(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counts(kinds: dict) -> list[Column]:
    of = lambda kind: F.filter("known", lambda s: s["kind"] == kind)
    return [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, with a checksum of those of known formats."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    rank = lambda s: F.array_position(F.array(*map(F.lit, [*secrets.FORMATS, "format"])), s["kind"])
    ordered = F.sort_array(F.transform(F.concat("known", "inferred"), lambda s: F.struct(
        s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *_counts(secrets.FORMATS), F.sha2(_digest(F.col("known")), 256).alias("base_sha256"),
                        _digest(ordered).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with a checksum of that of known formats."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *_counts(personal_data.FORMATS), F.sha2(_digest(F.col("known")), 256).alias("base_sha256"),
                        _digest(F.concat("known", "discovered")).alias("spans"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training text for each of its participants."""
    return chat.perspectives(_table(spark, folder, "conversations"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh label is moved on, to stand for labelling errors."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"),
                                                      F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("id") % 50 == 0)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match every benchmark item best."""
    return ranked_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
