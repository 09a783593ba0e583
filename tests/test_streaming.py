"""Streams resume from their checkpoints without loss or duplicates."""

import os

import pytest
from pyspark.sql import functions as F

from homescope.operators import scoring
from homescope.sources.tables import PRICE_REQUESTS_SCHEMA, TREE_PREDICTIONS_SCHEMA
from homescope.streaming import requests as streams


def _stage(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder``, one per arrival, and return the writers."""
    ordered = df.withColumn("_part", F.abs(F.xxhash64("request_id")) % parts + 1)
    writers = []
    for i in range(1, parts + 1):
        chunk = ordered.where(F.col("_part") == i).drop("_part")

        def write(chunk=chunk, i=i):
            chunk.coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i}"))
        writers.append(write)
    return writers


def _multiset(df, cols):
    rows = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda t: tuple((v is None, "" if v is None else v) for v in t))


@pytest.fixture
def requests(spark, small_dir):
    return spark.read.schema(PRICE_REQUESTS_SCHEMA).parquet(os.path.join(small_dir, "price_requests.parquet"))


def test_validation_stream_resumes(spark, requests, scratch):
    source = os.path.join(scratch, "source")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first, second = _stage(spark, requests, source, 2)
    first()
    stream = spark.readStream.schema(PRICE_REQUESTS_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
    streams.run_validate_stream(stream, out, ckpt).awaitTermination()
    second()
    stream = spark.readStream.schema(PRICE_REQUESTS_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
    streams.run_validate_stream(stream, out, ckpt).awaitTermination()
    batch = scoring.validate_requests(requests)
    cols = batch.columns
    assert _multiset(spark.read.parquet(out), cols) == _multiset(batch, cols)


def test_error_counts_survive_restart(spark, requests, scratch):
    source = os.path.join(scratch, "source")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first, second = _stage(spark, requests, source, 2)
    first()
    for write in (None, second):
        if write:
            write()
        stream = spark.readStream.schema(PRICE_REQUESTS_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
        streams.run_error_count_stream(stream, out, ckpt).awaitTermination()
    counts = streams.latest_counts(spark, out)
    assert counts.agg(F.sum("n")).first()[0] == requests.count()
    expected = streams.outcome_counts(scoring.validate_requests(requests))
    cols = ["error_kind", "error_field", "n", "out_of_range"]
    assert _multiset(counts, cols) == _multiset(expected, cols)


def test_band_stream_equals_batch(spark, small_dir):
    path = os.path.join(small_dir, "tree_predictions.parquet")
    streamed = streams.prediction_band_stream(spark, small_dir)
    batch = streams.band_stream(spark.read.schema(TREE_PREDICTIONS_SCHEMA).parquet(path))
    cols = ["request_id", "n_trees", "predicted_price", "price_text", "std_text"]
    assert _multiset(streamed, cols) == _multiset(batch, cols)


def test_score_stream_resumes_and_equals_batch(spark, requests, small_dir, scratch):
    from homescope.operators.training import ForestParams
    from homescope.plans import model_pipeline
    from homescope.plans.request_jobs import price_request_table
    from homescope.sources import read_listings

    model = model_pipeline.train_price_model(
        read_listings(spark, small_dir), params=ForestParams(num_trees=12, max_depth=6)).model
    source = os.path.join(scratch, "source")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for write in _stage(spark, requests, source, 2):
        write()
        stream = spark.readStream.schema(PRICE_REQUESTS_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
        streams.run_score_stream(model, stream, out, ckpt).awaitTermination()
    batch = price_request_table(model, requests)
    cols = ["request_id", "error_kind", "error_field", "predicted_price", "price_text", "std_text"]
    assert _multiset(spark.read.parquet(out), cols) == _multiset(batch, cols)
