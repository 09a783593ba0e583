"""Row-level feature expressions shared by training and scoring.

All functions map Columns to Columns. Divisions use ``try_divide`` and every
double result passes through ``finite`` so no feature is ever NaN or infinite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from homescope.functions.parsing import finite

# Size classes by living area, right-closed: (0, 1500], (1500, 2500],
# (2500, 3500], above 3500. Their ordinal codes are 0..3; no class is -1.
SIZE_EDGES = (1500.0, 2500.0, 3500.0)
SIZE_LABELS = ("Small", "Medium", "Large", "XLarge")
NO_SIZE_CODE = -1

# Training feature order of the price model.
MODEL_FEATURES = (
    "beds", "baths", "sqft", "days_on_market", "status_encoded",
    "bed_bath_ratio", "total_rooms", "sqft_per_room", "is_new_listing",
    "days_on_market_log", "size_category_encoded", "is_luxury",
    "bed_sqft_interaction", "bath_sqft_interaction",
)

# The same order without the flag derived from the target price.
LEAK_FREE_FEATURES = tuple(f for f in MODEL_FEATURES if f != "is_luxury")

INT_FEATURES = ("status_encoded", "is_new_listing", "size_category_encoded", "is_luxury")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_per_sqft(price, sqft) -> Column:
    """price / sqft; NULL when sqft is 0."""
    return finite(F.try_divide(_col(price), _col(sqft)))


def bed_bath_ratio(beds, baths) -> Column:
    """beds / baths, with 0 baths read as 0.5."""
    b = _col(baths)
    return finite(F.try_divide(_col(beds), F.when(b == 0, F.lit(0.5)).otherwise(b)))


def total_rooms(beds, baths) -> Column:
    return finite(_col(beds) + _col(baths))


def sqft_per_room(sqft, rooms) -> Column:
    """sqft / rooms, with 0 rooms read as 1."""
    r = _col(rooms)
    return finite(F.try_divide(_col(sqft), F.when(r == 0, F.lit(1.0)).otherwise(r)))


def interaction(a, b) -> Column:
    return finite(_col(a) * _col(b))


def is_new_listing(days) -> Column:
    """1 when days on market is at most 1, else 0."""
    return F.when(_col(days) <= 1, F.lit(1)).otherwise(F.lit(0))


def days_on_market_log(days) -> Column:
    """ln(1 + days); NULL when days <= -1."""
    d = _col(days)
    return F.when(d > -1, finite(F.log1p(d)))


def size_category(sqft) -> Column:
    """Size label; NULL when sqft is NULL or not positive."""
    s = _col(sqft)
    small, medium, large = SIZE_EDGES
    return (
        F.when(s.isNull() | (s <= 0), F.lit(None).cast("string"))
        .when(s <= small, F.lit(SIZE_LABELS[0]))
        .when(s <= medium, F.lit(SIZE_LABELS[1]))
        .when(s <= large, F.lit(SIZE_LABELS[2]))
        .otherwise(F.lit(SIZE_LABELS[3]))
    )


def size_category_code(sqft) -> Column:
    """Ordinal code 0..3 of the size label, -1 when there is no label."""
    s = _col(sqft)
    small, medium, large = SIZE_EDGES
    return (
        F.when(s.isNull() | (s <= 0), F.lit(NO_SIZE_CODE))
        .when(s <= small, F.lit(0))
        .when(s <= medium, F.lit(1))
        .when(s <= large, F.lit(2))
        .otherwise(F.lit(3))
    )


# Serving rules: how a single submitted home is turned into features. They
# deliberately differ from the training definitions above for zero baths,
# zero rooms, status and non-positive sqft.

def serving_bed_bath_ratio(beds, baths) -> Column:
    b = _col(baths)
    return finite(F.when(b > 0, F.try_divide(_col(beds), b)).otherwise(_col(beds)))


def serving_sqft_per_room(sqft, rooms) -> Column:
    r = _col(rooms)
    return finite(F.when(r > 0, F.try_divide(_col(sqft), r)).otherwise(_col(sqft)))


def serving_size_code(sqft) -> Column:
    s = _col(sqft)
    small, medium, large = SIZE_EDGES
    return (
        F.when(s <= small, F.lit(0))
        .when(s <= medium, F.lit(1))
        .when(s <= large, F.lit(2))
        .otherwise(F.lit(3))
    )


def serving_status_code(status) -> Column:
    """0 for exactly 'ACTIVE', 1 for anything else."""
    return F.when(_col(status) == F.lit("ACTIVE"), F.lit(0)).otherwise(F.lit(1))
