"""Request validation, serving features, per-tree bands and dollar text."""

import pytest

from homescope.operators import scoring
from homescope.operators.cleaning import StatusCodes

SCHEMA = "request_id bigint, beds string, baths string, sqft string, days_on_market string, status string"
# Made-up request: the form's default values.
DEFAULT = ("3", "2", "2000", "0", None)


def _validate(spark, *rows):
    df = spark.createDataFrame([(i,) + r for i, r in enumerate(rows)], SCHEMA)
    return [r.asDict() for r in scoring.validate_requests(df).orderBy("request_id").collect()]


@pytest.mark.parametrize("change,kind,field", [
    ({0: "3.5"}, "invalid", "beds"),
    ({2: None}, "missing", "sqft"),
    ({3: None}, None, None),
    ({3: ""}, "invalid", "days_on_market"),
    ({0: "abc", 2: None}, "invalid", "beds"),
    ({1: "two"}, "invalid", "baths"),
    ({1: "inf"}, "invalid", "baths"),
    ({2: "1,800"}, "invalid", "sqft"),
    ({2: "1800.0"}, "invalid", "sqft"),
    ({3: "Listed"}, "invalid", "days_on_market"),
    ({0: " 3 "}, None, None),
])
def test_validation_variants(spark, change, kind, field):
    row = list(DEFAULT)
    for i, v in change.items():
        row[i] = v
    r = _validate(spark, tuple(row))[0]
    assert (r["error_kind"], r["error_field"]) == (kind, field)
    if kind is None:
        assert r["beds"] == 3 and r["status"] == "ACTIVE"
    else:
        assert r["beds"] is None and r["in_range"] is False


def test_ranges(spark):
    rows = [DEFAULT, ("3", "0", "2000", "0", None), ("12", "2", "2000", "0", None),
            ("3", "2.25", "2000", "0", None), ("3", "2", "99999", "-3", "SOLD")]
    got = [r["in_range"] for r in _validate(spark, *rows)]
    assert got == [True, False, False, False, False]


def test_serving_features_rules(spark):
    df = spark.createDataFrame([(1, "3", "0", "2000", None, "pending")], SCHEMA)
    valid = scoring.validate_requests(df)
    f = scoring.serving_features(valid).first()
    assert f["bed_bath_ratio"] == 3.0 and f["status_encoded"] == 1.0
    assert f["size_category_encoded"] == 1.0 and f["is_luxury"] == 0.0


def test_consistent_features_rules(spark):
    df = spark.createDataFrame([(1, "3", "0", "600", None, "PENDING"), (2, "3", "1", "0", "5", "NEW")], SCHEMA)
    valid = scoring.validate_requests(df)
    table = spark.createDataFrame([("ACTIVE", 0), ("CONTINGENT", 1), ("PENDING", 2)], "status string, status_encoded int")
    codes = StatusCodes(table, 3)
    rows = {r["request_id"]: r for r in scoring.consistent_features(valid, codes).collect()}
    assert rows[1]["bed_bath_ratio"] == 6.0 and rows[1]["status_encoded"] == 2.0
    assert rows[2]["size_category_encoded"] == -1.0 and rows[2]["status_encoded"] == 3.0


def test_band_from_tree_predictions(spark):
    df = spark.createDataFrame([(1, [400000.0, 500000.0, 600000.0, 700000.0]), (2, [])],
                               "request_id bigint, tree_predictions array<double>")
    rows = {r["request_id"]: r for r in scoring.format_estimates(scoring.band_from_tree_predictions(df)).collect()}
    r = rows[1]
    assert r["predicted_price"] == pytest.approx(550000)
    assert r["prediction_std"] == pytest.approx(111803.40, abs=0.01)
    assert (r["ci_low"], r["ci_high"]) == (pytest.approx(330865.34, abs=0.01), pytest.approx(769134.66, abs=0.01))
    assert r["high_text"] == "$769,134"
    assert rows[2]["n_trees"] == 0 and rows[2]["predicted_price"] is None


@pytest.mark.parametrize("value,text", [(769134.66, "$769,134"), (1234567.99, "$1,234,567"),
                                        (999.5, "$999"), (-12345.9, "$-12,345"), (0.4, "$0")])
def test_dollars(spark, value, text):
    df = spark.createDataFrame([(value, value, value, value)], "predicted_price double, ci_low double, ci_high double, prediction_std double")
    assert scoring.format_estimates(df).first()["price_text"] == text
