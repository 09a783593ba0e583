"""The listings most like a home: same rooms, nearest living area.

Homes and listings are put in one sorted order of beds, baths and square feet. A home's nearest
listings are its neighbours there, so each home looks up a handful of places by number. No home meets all
listings of its kind, however many share the same rooms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.operators.ordering import running_total
from homescope.session import materialize

KIND = ("beds", "baths")


def comparable_listings(homes: DataFrame, listings: DataFrame, n: int = 5, key: str = "request_id") -> DataFrame:
    """The ``n`` listings nearest in sqft to each home, of those with the same beds and baths.

    ``homes`` has ``key``, beds, baths and sqft; ``listings`` has listing_id, price, beds, baths and sqft. Rows with the
    same id are copies and count once. Returns key, comp_rank (from 1), listing_id, price, sqft and sqft_diff; ties go
    to the lower listing_id. A home with fewer comparable listings gets as many rows as there are.
    """
    homes = homes.select(key, *[F.col(c).cast("double").alias(c) for c in (*KIND, "sqft")]).dropDuplicates([key])
    points = homes.select(*KIND, "sqft").distinct()
    offers = listings.select("listing_id", "price", *KIND, "sqft").dropDuplicates(["listing_id"])
    # Of listings with equal rooms and sqft only the first n can be among anyone's nearest.
    alike = Window.partitionBy(*KIND, "sqft").orderBy("listing_id")
    offers = offers.withColumn("_r", F.row_number().over(alike)).where(F.col("_r") <= n).drop("_r")

    both = points.withColumn("is_offer", F.lit(0)).unionByName(offers.withColumn("is_offer", F.lit(1)), allowMissingColumns=True)
    placed = materialize(running_total(both, *KIND, "sqft", "is_offer", "listing_id", amount="is_offer", out="place"))
    offers = placed.where("is_offer = 1").select("place", "listing_id", "price", *[F.col(c).alias(f"_{c}") for c in (*KIND, "sqft")])
    # Equal ones lie in order of their id, so below a home the last n of them may be cut: n - 1 more places hold the rest.
    places = F.explode(F.sequence(F.col("place") - (2 * n - 1), F.col("place") + (n - 1))).alias("place")
    near = placed.where("is_offer = 0").select(*KIND, "sqft", places).join(offers, "place")
    for c in KIND:
        near = near.where(F.col(c) == F.col(f"_{c}"))
    entry = F.struct(F.abs(F.col("_sqft") - F.col("sqft")).alias("sqft_diff"), "listing_id", "price", F.col("_sqft").alias("sqft"))
    nearest = near.groupBy(*KIND, "sqft").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, n).alias("found"))
    matched = homes.join(nearest, [*KIND, "sqft"]).select(key, F.posexplode("found").alias("rank", "comp"))
    return matched.select(key, (F.col("rank") + 1).alias("comp_rank"), "comp.listing_id", "comp.price", "comp.sqft", "comp.sqft_diff")
