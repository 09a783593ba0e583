"""Copies of listings, prices by postal code and model drift, against pandas."""

import numpy as np
import pandas as pd

from homescope.functions.parsing import coerce_numeric, is_whole_number
from homescope.operators import cleaning
from homescope.plans import listing_jobs, valuation_jobs
from homescope.sources import read_listings, read_table, read_valuations


def test_text_with_a_line_break_is_no_number(spark):
    texts = ["1800", " 1800 ", "1800\n", "1800\r\n", "\n1800", "18\n00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select(coerce_numeric("t").alias("n"), is_whole_number("t").alias("w")).collect()
    assert [r.n for r in got] == [1800, 1800, None, None, None, None]
    assert [r.w for r in got] == [True, True, False, False, False, False]


def test_dedupe_listings(spark, small_dir):
    raw = read_listings(spark, small_dir)
    out = listing_jobs.dedupe_listings(spark, small_dir).toPandas()
    assert out.listing_id.is_unique
    assert len(out) + out.copies_removed.sum() == raw.count()
    counts = raw.groupBy("listing_id").count().toPandas().set_index("listing_id")["count"]
    assert (out.set_index("listing_id").copies_removed + 1).sort_index().equals(counts.sort_index())


def test_profile_of_unique_listings(spark, small_dir):
    unique = listing_jobs.dedupe_listings(spark, small_dir)
    assert unique.drop("copies_removed").groupBy("listing_id").count().where("count > 1").count() == 0
    r = listing_jobs.unique_listings_profile(spark, small_dir).first()
    kept = cleaning.clean_listings(unique)
    assert (r["copies_removed"], r["rows_kept"]) == (unique.agg({"copies_removed": "sum"}).first()[0], kept.count())
    assert r["rows_kept"] + r["rows_removed"] == unique.count()
    assert cleaning.unique_listings(unique.drop("copies_removed")).where("copies_removed > 0").count() == 0


def test_models_train_on_unique_listings(spark, small_dir):
    from homescope.operators.training import ForestParams
    from homescope.plans import model_pipeline

    unique = listing_jobs.dedupe_listings(spark, small_dir)
    run = model_pipeline.train_price_model(unique, ForestParams(num_trees=5, max_depth=4))
    assert run.metrics["train_rows"] + run.metrics["test_rows"] == cleaning.clean_listings(unique).count()
    sides = run.split_rows.groupBy("listing_id").agg({"split": "count"})
    assert sides.where("`count(split)` > 1").count() == 0


def test_rejected_listings_add_up(spark, small_dir):
    copies = listing_jobs.rejected_listings(spark, small_dir).groupBy("listing_id").agg({"copies": "max"})
    assert copies.agg({"max(copies)": "sum"}).first()[0] == listing_jobs.cleaning_summary(spark, small_dir).first()["rows_removed"]
    assert copies.join(listing_jobs.preprocess_listings(spark, small_dir), "listing_id").count() == 0


def test_price_by_postal_code(spark, small_dir):
    rows = cleaning.clean_listings(read_listings(spark, small_dir)).select("listing_id", "price")
    codes = read_listings(spark, small_dir).select("listing_id", "postal_code").distinct()
    prices = rows.join(codes, "listing_id").toPandas().groupby("postal_code").price
    got = listing_jobs.price_by_postal_code(spark, small_dir).toPandas().set_index("postal_code").sort_index()
    assert got.n.to_dict() == prices.count().to_dict()
    for column, share in (("p25", 0.25), ("median_price", 0.5), ("p75", 0.75)):
        np.testing.assert_allclose(got[column], prices.quantile(share).sort_index())
    np.testing.assert_allclose(got.iqr, got.p75 - got.p25)


def test_model_drift_by_version(spark, small_dir):
    tested = read_valuations(spark, small_dir).where("split = 'test'").toPandas()[["model_version", "scored_at", "predicted", "actual"]]
    sold = read_table(spark, small_dir, "sale_valuations").toPandas().rename(columns={"sale_price": "actual"})[tested.columns]
    rows = pd.concat([tested, sold])
    rows["month"] = rows.scored_at.dt.to_period("M").dt.start_time.dt.date
    rows["error"] = rows.predicted - rows.actual
    rows["share"] = (100 * rows.error.abs() / rows.actual).where(rows.actual != 0)
    want = rows.groupby(["model_version", "month"]).agg(n=("error", "size"), bias=("error", "mean"), mape=("share", "mean")).sort_index()
    want["mape_change"] = want.mape - want.groupby("model_version").mape.transform("first")
    got = valuation_jobs.model_drift_by_version(spark, small_dir).toPandas().set_index(["model_version", "month"]).sort_index()
    assert got.index.tolist() == want.index.tolist()
    np.testing.assert_allclose(got.astype(float), want.astype(float), atol=1e-6)
