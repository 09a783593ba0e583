"""Nearest listings against a comparison with all of them. All homes are made up."""

import random

from homescope.operators.comparables import comparable_listings


def test_nearest_of_many_alike(spark):
    rnd = random.Random(4)
    # One kind of home is very common, sizes repeat, and some listings occur twice.
    listings = [(i, 1000.0 + i, *((3.0, 2.0) if i % 4 else (float(i % 3), 1.5)), float(rnd.choice([1200, 1500, 1501, rnd.randrange(900, 2500)]))) for i in range(900)]
    homes = [(i, *((3, 2.0) if i % 3 else (i % 4, 1.5)), rnd.choice([1200, 1500, 800, 3000, rnd.randrange(900, 2500)])) for i in range(300)]
    rnd.shuffle(listings)
    home_rows = spark.createDataFrame(homes + homes[:9], "request_id long, beds int, baths double, sqft int")
    offer_rows = spark.createDataFrame(listings + listings[:50], "listing_id long, price double, beds double, baths double, sqft double").repartition(5)
    got = {}
    for r in comparable_listings(home_rows, offer_rows).collect():
        got.setdefault(r["request_id"], {})[r["comp_rank"]] = (r["sqft_diff"], r["listing_id"], r["price"], r["sqft"])
    for key, beds, baths, sqft in homes:
        want = sorted((abs(s - sqft), i, p, s) for i, p, b, h, s in listings if (b, h) == (beds, baths))[:5]
        assert got.pop(key, {}) == dict(enumerate(want, 1))
    assert got == {}
