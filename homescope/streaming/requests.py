"""Structured Streaming jobs over arriving pricing requests and tree predictions.

Requests are independent, so validation, pricing and band formatting are
stateless per row: the streaming plan is the batch plan, appended to a file
sink whose checkpoint makes each row land exactly once across stops and
restarts. Outcome counts are a streaming aggregation with its state in the
checkpoint; each micro-batch's updated counts are written under their batch
id, so a replayed batch overwrites its own output instead of adding to it.

The ``run_*`` functions take explicit output and checkpoint folders, so a
stopped stream resumes from its last committed offsets. The registered jobs
give each run fresh folders under the session's checkpoint directory and
drain everything available with an ``availableNow`` trigger.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homescope.operators import scoring
from homescope.plans import model_pipeline
from homescope.plans.request_jobs import BAND_COLUMNS, TEXT_COLUMNS, price_request_table
from homescope.session import checkpoint_dir
from homescope.sources import read_listings
from homescope.sources.tables import SCHEMAS, table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table: its folder of Parquet files, or a single file.

    New files appearing in the folder are picked up in arrival order.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def fresh_folders(spark: SparkSession, name: str) -> tuple:
    base = f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"
    return f"{base}/output", f"{base}/checkpoint"


def append_to_files(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                    query_name: str | None = None):
    """Append a stream to a Parquet file sink; exactly once per row across restarts."""
    writer = (
        stream.writeStream.format("parquet").outputMode("append")
        .option("path", output).option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_validate_stream(requests: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Start a stream appending validated requests to ``output``."""
    return append_to_files(scoring.validate_requests(requests), output, checkpoint, available_now)


def run_score_stream(model, requests: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Price a request stream with a model trained before the stream starts."""
    if model is None:
        raise ValueError("train or load the model before starting the stream")
    return append_to_files(price_request_table(model, requests), output, checkpoint, available_now)


def band_stream(tree_predictions: DataFrame) -> DataFrame:
    """Per-tree arrays turned into estimates, bands and text (NULL text for empty arrays)."""
    banded = scoring.band_from_tree_predictions(tree_predictions)
    texts = scoring.format_estimates(banded)
    return texts.select(
        "request_id", "model_version", "n_trees", *BAND_COLUMNS,
        *[F.when(F.col("n_trees") > 0, F.col(c)).alias(c) for c in TEXT_COLUMNS],
    )


def run_band_stream(tree_predictions: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Start a stream appending banded estimates to ``output``."""
    return append_to_files(band_stream(tree_predictions), output, checkpoint, available_now)


def outcome_counts(validated: DataFrame) -> DataFrame:
    """Rows per (error_kind, error_field) outcome and valid rows out of the form's ranges."""
    return validated.groupBy("error_kind", "error_field").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((~F.col("in_range")) & F.col("error_kind").isNull()).alias("out_of_range"),
    )


def run_error_count_stream(requests: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Running outcome counts; each batch's updated groups go to ``output/batch=<id>``."""
    counts = outcome_counts(scoring.validate_requests(requests))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The newest count of every outcome group across the written batches."""
    updates = spark.read.parquet(output)
    w = Window.partitionBy("error_kind", "error_field").orderBy(F.desc("batch"))
    return updates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "error_kind", "error_field", "n", "out_of_range"
    )


def validate_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests validated as they arrive; the drained output of a fresh run."""
    output, ckpt = fresh_folders(spark, "validate-requests")
    drain(run_validate_stream(read_stream(spark, data_dir, "price_requests"), output, ckpt))
    return spark.read.parquet(output)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests priced as they arrive with a model trained once before the stream."""
    model = model_pipeline.default_run(read_listings(spark, data_dir)).model
    output, ckpt = fresh_folders(spark, "score-requests")
    drain(run_score_stream(model, read_stream(spark, data_dir, "price_requests"), output, ckpt))
    return spark.read.parquet(output)


def prediction_band_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-tree predictions turned into estimates as they are produced."""
    output, ckpt = fresh_folders(spark, "prediction-band")
    drain(run_band_stream(read_stream(spark, data_dir, "tree_predictions"), output, ckpt))
    return spark.read.parquet(output)


def request_error_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running request outcome counts, restart-safe; the newest count of each group."""
    output, ckpt = fresh_folders(spark, "request-error-counts")
    drain(run_error_count_stream(read_stream(spark, data_dir, "price_requests"), output, ckpt))
    return latest_counts(spark, output)
