"""How long pricing requests take to arrive, kept up to date as they stream in.

Each channel's state is a few sums and a KLL sketch of its latencies. Sketches merge, so tasks sum up their
own rows first and a channel with most of the rows costs one small sketch a task. The state is in the
checkpoint: a restart goes on from the last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.streaming.requests import drain, fresh_folders, read_stream

#: Requests that take this many seconds are late.
LATE_SECONDS = 3600
#: How far event time may lag behind the newest request before it counts as settled.
WATERMARK = "1 hour"
#: Size of a latency sketch; its percentiles are off by about 0.13 % of the ranks.
SKETCH_SIZE = 4096
PERCENTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}


def latency_profile(requests: DataFrame) -> DataFrame:
    """Rows, mean, greatest and late latencies and percentiles per channel, of a table or a stream.

    Latency is received_at minus submitted_at in seconds; clocks that differ can make it negative. On a
    stream, event time follows submitted_at with a watermark, but every row counts, also one behind it: the
    groups are channels, not times, so no state is ever closed.
    """
    seconds = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / 1_000_000
    rows = requests.withWatermark("submitted_at", WATERMARK) if requests.isStreaming else requests
    profile = rows.select("channel", seconds.alias("s")).groupBy("channel").agg(
        F.count("*").alias("n"), F.avg("s").alias("mean_s"), F.max("s").alias("max_s"), F.count_if(F.col("s") >= LATE_SECONDS).alias("late"),
        F.kll_sketch_agg_double("s", SKETCH_SIZE).alias("sketch"),
    )
    percentiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in PERCENTILES.items()]
    return profile.select("channel", "n", "mean_s", "max_s", "late", (F.col("late") / F.col("n")).alias("late_share"), *percentiles)


def run_latency_stream(requests: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Keep the profile of a request stream; each batch writes all channels to ``output/batch=<id>``.

    A batch that is run again after a failure replaces its own output.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = latency_profile(requests).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def newest_profile(spark: SparkSession, output: str) -> DataFrame:
    """The profile after the last batch; only that batch's file is read."""
    batches = spark.read.parquet(output)
    last = max(int(path.rsplit("/batch=", 1)[1].split("/")[0]) for path in batches.inputFiles())
    return batches.where(F.col("batch") == last).drop("batch")


def request_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency of all pricing requests by channel, from a fresh run over the request stream."""
    output, checkpoint = fresh_folders(spark, "request-latency")
    drain(run_latency_stream(read_stream(spark, data_dir, "price_requests"), output, checkpoint))
    return newest_profile(spark, output)
