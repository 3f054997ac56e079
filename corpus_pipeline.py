"""Cleans a document corpus in stages and packs what is left into training sequences.

Each stage takes the documents that the one before has kept. Its result is stored as Parquet in
the session's shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.llm.decontamination import find_leaks
from panelstar.llm.near_duplicates import duplicate_classes, text_key
from panelstar.llm.packing import pack_documents
from panelstar.llm.secret_scan import redacted
from panelstar.llm.toxicity import REJECTED, fit_on_labels, with_toxicity
from panelstar.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents below the toxicity threshold. The model learns from the source's labels."""
    scored = with_toxicity(docs, fit_on_labels(spark, source_dir), "_toxicity")
    return scored.where(F.col("_toxicity") < REJECTED).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the least id, then text."""
    found = cut_lineage(duplicate_classes(docs))
    first = found.groupBy("class_key").agg(F.min(F.struct("doc_id", "key")).alias("kept"))
    kept = first.select(F.col("kept.doc_id").alias("_id"), F.col("kept.key").alias("_kept"))
    keyed = docs.withColumn("_key", text_key(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_kept"))
    # Repeated rows share both id and text.
    left = keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_key"])
    return left.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    leaking = leaks.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_leaking")).distinct()
    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_leaking"))
    keyed = docs.withColumn("_key", text_key(F.col("text")))
    return keyed.join(leaking, same, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and their lengths brought up to date."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, source_dir))
    return docs
