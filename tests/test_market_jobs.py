"""Out-of-fold prices and the backtest with small forests over the smallest listings table."""

import pytest
from pyspark.sql import functions as F

from homescope.operators.training import ForestParams
from homescope.plans import market_jobs
from homescope.sources import read_listings

SMALL = ForestParams(num_trees=12, max_depth=6)


@pytest.fixture(scope="module")
def homes(spark, small_dir):
    return market_jobs.model_homes(read_listings(spark, small_dir))


def changed(homes, ids):
    return homes.withColumn("price", F.when(F.col("listing_id").isin(ids), F.lit(9e6)).otherwise(F.col("price")))


def test_a_home_has_no_part_in_its_estimate(homes):
    before = {r["listing_id"]: r for r in market_jobs.find_underpriced(homes, SMALL).collect()}
    assert set(before) == {r[0] for r in homes.select("listing_id").collect()}
    someone = min(before)
    after = {r["listing_id"]: r for r in market_jobs.find_underpriced(changed(homes, [someone]), SMALL).collect()}
    assert after[someone]["expected_price"] == before[someone]["expected_price"] and after[someone]["price"] == 9e6
    assert any(after[k]["expected_price"] != before[k]["expected_price"] for k in before)
    for r in before.values():
        assert r["underpriced"] == (0 < r["price"] < r["ci_low"])
        assert r["gap_pct"] == pytest.approx(100 * (r["expected_price"] - r["price"]) / r["expected_price"])
    prices = [(r["price"], r["expected_price"]) for r in before.values() if r["price"] > 0]
    mean = sum(p for p, _ in prices) / len(prices)
    assert 1 - sum((p - e) ** 2 for p, e in prices) / sum((p - mean) ** 2 for p, _ in prices) > 0.5


def test_asking_prices_of_sold_homes_change_nothing(spark, homes, small_dir):
    sales = spark.read.parquet(f"{small_dir}/sale_valuations.parquet")
    first = sorted(map(tuple, market_jobs.backtest(homes, sales, SMALL).collect()))
    sold = [r[0] for r in sales.select("listing_id").distinct().collect()]
    assert first == sorted(map(tuple, market_jobs.backtest(changed(homes, sold), sales, SMALL).collect()))
    known = {r[0] for r in homes.select("listing_id").collect()}
    want = {}
    for r in sales.where("sale_price <> 0").collect():
        if r["listing_id"] in known:
            want.setdefault(r["model_version"], []).append((r["predicted"] - r["sale_price"], r["sale_price"]))
    for version, n, bias, _, mape, new_mape, better in first:
        errors = want.pop(version)
        assert n == len(errors) and bias == pytest.approx(sum(e for e, _ in errors) / n)
        assert mape == pytest.approx(100 * sum(abs(e / s) for e, s in errors) / n)
        assert new_mape < 25 and better == (new_mape < mape)
    assert want == {}
