"""From raw documents to packed training sequences.

    run(spark, data_dir)

applies STAGES to the documents table. Each stage takes the documents that the stage
before it kept, and its decisions take effect: what it rejects is gone from its result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.columns import text_apart, with_text
from homescope.llm.decontaminate import remove_leaks
from homescope.llm.near_duplicates import BROADCAST_IDS, near_duplicates
from homescope.llm.packing import pack_documents
from homescope.llm.personal_data import redact_personal_data, train_candidate_model
from homescope.llm.quality_rules import apply_quality_rules
from homescope.session import attach, checkpoint_dir
from homescope.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """Documents with n_chars, if they have it, as their text now is."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    good = apply_quality_rules(text_apart(docs)).where(F.size("failed_rules") == 0)
    return with_text(good, F.col("text"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    doc_id names a document: rows that repeat the kept one's id all stay.
    """
    copies = near_duplicates(docs, shingle_words=5, similarity=0.8).where("NOT kept").select("doc_id")
    return attach(docs, copies, "doc_id", "left_anti", BROADCAST_IDS)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return _recounted(remove_leaks(docs, read_table(spark, data_dir, "benchmark")))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _recounted(redact_personal_data(docs, train_candidate_model(docs)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages; results in between are Parquet tables in checkpoint storage."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
