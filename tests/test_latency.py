"""The latency profile over several arrivals, restarts and very late rows."""

import datetime as dt

import pytest

from homescope.sources.tables import PRICE_REQUESTS_SCHEMA
from homescope.streaming import latency

START = dt.datetime(2025, 3, 1)


def arrivals():
    """Made-up requests in three arrivals; the last one is days behind the watermark of the first."""
    parts = []
    for part, day in enumerate((9, 10, 1)):
        rows = []
        for i in range(4000):
            sent = START + dt.timedelta(days=day, seconds=i)
            took = -0.5 if i % 500 == 0 else (i * 37 % 4000) / 700 + 7200 * (i % 40 == 0)
            rows.append((part * 4000 + i, sent, sent + dt.timedelta(seconds=took), "api" if i % 5 else "form", None, None, None, None, None))
        parts.append(rows + rows[:3])
    return parts


def test_restarts_and_late_rows_count(spark, scratch):
    source, output, checkpoint = (f"{scratch}/{n}" for n in ("source", "output", "checkpoint"))
    for i, rows in enumerate(arrivals()):
        spark.createDataFrame(rows, PRICE_REQUESTS_SCHEMA).coalesce(1).write.parquet(f"{source}/arrival-{i}")
        stream = spark.readStream.schema(PRICE_REQUESTS_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
        latency.run_latency_stream(stream, output, checkpoint).awaitTermination()
    got = {r["channel"]: r for r in latency.newest_profile(spark, output).collect()}
    assert set(got) == {"api", "form"}
    for channel, r in got.items():
        values = sorted((row[2] - row[1]).total_seconds() for rows in arrivals() for row in rows if row[3] == channel)
        n = len(values)
        late = sum(v >= 3600 for v in values)
        assert (r["n"], r["late"], r["max_s"]) == (n, late, values[-1])
        assert r["mean_s"] == pytest.approx(sum(values) / n) and r["late_share"] == pytest.approx(late / n)
        for name, f in latency.PERCENTILES.items():
            assert sum(v < r[name] for v in values) <= (f + 0.005) * n + 1
            assert sum(v <= r[name] for v in values) >= (f - 0.005) * n - 1


def test_whole_table(spark, small_dir):
    r = latency.request_latency_profile(spark, small_dir).agg({"n": "sum"}).first()
    assert r[0] == spark.read.parquet(f"{small_dir}/price_requests.parquet").count()
