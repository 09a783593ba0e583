"""Parsing and preprocessing of hand-written listing rows with known answers."""

import math

import pytest

from homescope.operators import cleaning, preparation, profiling

# Made-up listings covering bin edges, zero divisors, junk text and the rule
# that the luxury threshold and status codes are learned before the drop.
EDGE_ROWS = [
    (1, "$450,000", "3", "2", "1500", "Listed", "ACTIVE"),
    (2, "$600,000", "4", "2.5", "2500", "1", "PENDING"),
    (3, "$800,000", "5", "4", "3500", "2", "ACTIVE"),
    (4, "$1,200,000", "6", "5", "3501", None, "PENDING"),
    (5, "$300,000", "2", "0", "1501", "3 days", "ACTIVE"),
    (6, "$250,000", "0", "0", "600", "30", None),
    (7, "$500,000", "3", "2", "0", "-2", "ACTIVE"),
    (8, "Contact agent", "3", "2", "1800", "5", "ACTIVE"),
    (9, "$2,000,000", "5", "4", "4,200", "9", "CONTINGENT"),
    (10, "$900,000", "--", "3", "2800", "7", "ACTIVE"),
]
SCHEMA = "listing_id bigint, price string, beds string, baths string, sqft string, days_on_market string, status string"

# id: (days, price_per_sqft, bed_bath_ratio, sqft_per_room, is_new, size code, is_luxury, status code)
EXPECTED = {
    1: (0, 300, 1.5, 300, 1, 0, 0, 0),
    2: (1, 240, 1.6, 384.6154, 1, 1, 0, 2),
    3: (2, 228.5714, 1.25, 388.8889, 0, 2, 0, 0),
    4: (0, 342.7592, 1.2, 318.2727, 1, 3, 1, 2),
    5: (0, 199.8668, 4, 750.5, 1, 1, 0, 0),
    6: (30, 416.6667, 0, 600, 0, 0, 0, 3),
    7: (-2, None, 1.5, 0, 1, -1, 0, 0),
}


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SCHEMA)


def test_preprocess_edge_rows(edge):
    rows, state = cleaning.preprocess_listings(edge)
    assert state.luxury_threshold == 900_000
    assert state.status_codes == {"ACTIVE": 0, "CONTINGENT": 1, "PENDING": 2}
    got = {r["listing_id"]: r for r in rows.collect()}
    assert sorted(got) == list(range(1, 8))
    for i, (days, ppsf, ratio, spr, new, size, lux, status) in EXPECTED.items():
        r = got[i]
        assert r["days_on_market"] == days
        if ppsf is None:
            assert r["price_per_sqft"] is None
        else:
            assert round(r["price_per_sqft"], 4) == pytest.approx(ppsf)
        assert round(r["bed_bath_ratio"], 4) == pytest.approx(ratio)
        assert round(r["sqft_per_room"], 4) == pytest.approx(spr)
        assert (r["is_new_listing"], r["size_category_encoded"], r["is_luxury"], r["status_encoded"]) == (
            new, size, lux, status)
    assert got[7]["days_on_market_log"] is None


def test_median_fill_of_missing_log(edge):
    rows, _ = cleaning.preprocess_listings(edge)
    prepared, medians = preparation.prepare_features(rows)
    assert medians["days_on_market_log"][0] == pytest.approx(math.log(2) / 2)
    row7 = prepared.where("listing_id = 7").first()
    assert row7["days_on_market_log"] == pytest.approx(0.346574, abs=1e-6)


def test_cleaning_summary_edge_rows(edge):
    s = profiling.cleaning_summary(cleaning.parse_listing_fields(edge)).first()
    assert (s["rows_removed"], s["rows_kept"]) == (3, 7)
    assert (s["min_price"], s["max_price"]) == (250_000, 1_200_000)
    assert s["mean_price"] == pytest.approx(585_714.2857, abs=0.01)
    assert s["median_price"] == 500_000


@pytest.mark.parametrize("text,price", [
    (" $450,000 ", 450000.0), ("450000.00", 450000.0), ("$0", 0.0), ("$1.25M", None),
    ("TBD", None), ("$—", None), ("Call for price", None), (None, None), ("NaN", None),
    ("inf", None), ("1e999", None), ("+5", 5.0), (".5", 0.5), ("3.", 3.0),
])
def test_price_parsing(spark, text, price):
    df = spark.createDataFrame([(1, text, "3", "2", "1800", "1", "ACTIVE")], SCHEMA)
    assert cleaning.parse_listing_fields(df).first()["price"] == price


@pytest.mark.parametrize("text,days", [
    ("Listed", 0.0), ("12 days", 0.0), (" 12", 12.0), ("-2", -2.0), ("-", 0.0), (None, 0.0),
    ("listed", 0.0), ("3.5", 3.5),
])
def test_days_parsing(spark, text, days):
    df = spark.createDataFrame([(1, "$1", "3", "2", "1800", text, "ACTIVE")], SCHEMA)
    assert cleaning.parse_listing_fields(df).first()["days_on_market"] == days


def test_comma_sqft_is_missing(spark):
    df = spark.createDataFrame([(1, "$1", "3.0", "2.50", "1,800", "1", "ACTIVE")], SCHEMA)
    r = cleaning.parse_listing_fields(df).first()
    assert (r["beds"], r["baths"], r["sqft"]) == (3.0, 2.5, None)


def test_status_codes_are_exact_and_null_last(spark):
    rows = [(i, "$1", "1", "1", "100", "1", s) for i, s in
            enumerate(["ACTIVE", "ACTIVE ", "Active", None, "PENDING", "ACTIVE"])]
    vocab = cleaning.status_vocabulary(cleaning.parse_listing_fields(spark.createDataFrame(rows, SCHEMA)))
    got = [tuple(r) for r in vocab.orderBy("status_encoded").collect()]
    assert got == [("ACTIVE", 0, 2), ("ACTIVE ", 1, 1), ("Active", 2, 1), ("PENDING", 3, 1), (None, 4, 1)]


def test_status_codes_have_no_limit(spark):
    rows = spark.range(250_000).selectExpr("hex(id) AS status").unionAll(spark.range(3).selectExpr("CAST(NULL AS string)")).repartition(6)
    codes = cleaning.StatusCodes.learn(rows)
    want = sorted(f"{i:X}" for i in range(250_000))
    assert codes.size == 250_000 and list(codes.as_dict()) == want
    coded = cleaning.encode_status(spark.createDataFrame([(want[7],), (None,), ("?",)], "status string"), codes).collect()
    assert {r["status"]: r["status_encoded"] for r in coded} == {want[7]: 7, None: 250_000, "?": 250_000}


def test_no_infinite_or_nan_features(spark):
    rows = [(1, "$500", "1e300", "1e300", "1e300", "-1", "ACTIVE"), (2, "$5", "0", "0", "0", "-5", "X")]
    rows_df, _ = cleaning.preprocess_listings(spark.createDataFrame(rows, SCHEMA))
    for r in rows_df.collect():
        for v in r.asDict().values():
            if isinstance(v, float):
                assert math.isfinite(v)


def test_column_helpers_agree_with_listing_parser(spark):
    from homescope.functions import coerce_numeric, parse_currency, parse_days

    texts = [" $450,000 ", "1,800", "12 days", "Listed", " 12", "1e999", "NaN", None, "-2", "3."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", parse_currency("t").alias("p"), coerce_numeric("t").alias("n"),
                    parse_days("t").alias("d")).orderBy("i").collect()
    rows = [(i, t, t, t, t, t, "ACTIVE") for i, t in enumerate(texts)]
    parsed = cleaning.parse_listing_fields(spark.createDataFrame(rows, SCHEMA)).orderBy("listing_id").collect()
    for g, p in zip(got, parsed):
        assert (g["p"], g["n"], g["d"]) == (p["price"], p["beds"], p["days_on_market"])
