"""Cleaning raw listings into typed, feature-enriched model rows.

Raw listings arrive as text. Cleaning parses them, derives the ratio, timing
and size features, learns two statistics over *all* parsed rows (the luxury
price threshold and the status vocabulary), and only then drops rows that
lack price, beds, baths or sqft. Learning after the drop would shift both
statistics, so the order is part of the semantics.

Both are returned to the caller as a ``ListingState`` so scoring can reuse them. The
vocabulary stays a table, however many values it has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions import features as fx
from homescope.functions.parsing import finite, number_or_null
from homescope.operators.ordering import number_rows
from homescope.operators.quantiles import exact_quantiles
from homescope.session import materialize

REQUIRED = ("price", "beds", "baths", "sqft")
LUXURY_FRACTION = 0.75

PREPROCESSED_COLUMNS = (
    "listing_id", "price", "beds", "baths", "sqft", "days_on_market", "status",
    "price_per_sqft", "bed_bath_ratio", "total_rooms", "sqft_per_room", "is_new_listing",
    "days_on_market_log", "size_category", "size_category_encoded", "is_luxury",
    "bed_sqft_interaction", "bath_sqft_interaction", "status_encoded",
)


@dataclass(frozen=True)
class StatusCodes:
    """The status vocabulary: a written table (status, status_encoded, n) and its size without null."""

    table: DataFrame
    size: int

    @classmethod
    def learn(cls, rows: DataFrame) -> "StatusCodes":
        """The vocabulary of all ``rows``, null last."""
        table = materialize(status_vocabulary(rows))
        return cls(table, table.where("status IS NOT NULL").count())

    def as_dict(self) -> dict:
        """{status: code}, for showing a short vocabulary."""
        return {r["status"]: r["status_encoded"] for r in self.table.where("status IS NOT NULL").orderBy("status_encoded").collect()}


@dataclass(frozen=True)
class ListingState:
    """Statistics learned from all parsed listings before any row is dropped."""

    luxury_threshold: float | None
    codes: StatusCodes

    @property
    def status_codes(self) -> dict:
        return self.codes.as_dict()


def parse_listing_fields(raw: DataFrame, keep=()) -> DataFrame:
    """Typed listing fields; unparsable text becomes NULL (days become 0).

    Columns named in ``keep`` are passed on as they are.

    Parsing runs in three projections (trimmed text, matched number, finite
    number) so each intermediate is computed once per row even when the raw
    fields are themselves expressions; Catalyst keeps such projections apart
    rather than repeating a non-trivial expression.
    """
    text = raw.select(
        F.col("listing_id").cast("long").alias("listing_id"),
        F.trim(F.translate(F.col("price").cast("string"), "$,", "")).alias("_price"),
        F.trim(F.col("beds").cast("string")).alias("_beds"),
        F.trim(F.col("baths").cast("string")).alias("_baths"),
        F.trim(F.col("sqft").cast("string")).alias("_sqft"),
        F.col("days_on_market").cast("string").alias("_days_raw"),
        F.col("status"),
        *keep,
    )
    numbers = text.select(
        "listing_id",
        *[number_or_null(f"_{c}").alias(f"_{c}_n") for c in ("price", "beds", "baths", "sqft")],
        F.when(F.col("_days_raw") == F.lit("Listed"), F.lit(0.0))
        .otherwise(number_or_null(F.trim("_days_raw"))).alias("_days_n"),
        "status",
        *keep,
    )
    return numbers.select(
        "listing_id",
        *[finite(f"_{c}_n").alias(c) for c in ("price", "beds", "baths", "sqft")],
        F.coalesce(finite("_days_n"), F.lit(0.0)).alias("days_on_market"),
        "status",
        *keep,
    )


def add_listing_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "price_per_sqft": fx.price_per_sqft("price", "sqft"),
        "bed_bath_ratio": fx.bed_bath_ratio("beds", "baths"),
        "total_rooms": fx.total_rooms("beds", "baths"),
    }).withColumns({
        "sqft_per_room": fx.sqft_per_room("sqft", "total_rooms"),
        "bed_sqft_interaction": fx.interaction("beds", "sqft"),
        "bath_sqft_interaction": fx.interaction("baths", "sqft"),
    })


def add_market_timing(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "is_new_listing": fx.is_new_listing("days_on_market"),
        "days_on_market_log": fx.days_on_market_log("days_on_market"),
    })


def add_size_category(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "size_category": fx.size_category("sqft"),
        "size_category_encoded": fx.size_category_code("sqft"),
    })


def derive_features(parsed: DataFrame) -> DataFrame:
    """All row-level derived features (no learned statistics)."""
    return add_size_category(add_market_timing(add_listing_ratios(parsed)))


def is_complete():
    """Predicate of a usable row: price, beds, baths and sqft all present."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def unique_listings(raw: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of exact copies removed.

    Rows are counted before the shuffle, so a row repeated at will costs one row per task. The result has
    all listing columns, so profiling and training take it as they take raw listings.
    """
    return raw.groupBy(*raw.columns).agg((F.count("*") - 1).alias("copies_removed"))


def rejected_fields(raw: DataFrame) -> DataFrame:
    """The fields for which cleaning drops a listing, with their raw text.

    One row for each rejected listing and field: listing_id, field, problem (``missing`` without a raw value, else
    ``invalid``), raw_value and copies (how often the listing occurs).
    """
    kept = {f"_raw_{c}": F.col(c).cast("string") for c in REQUIRED}
    parsed = parse_listing_fields(raw.withColumns(kept), keep=tuple(kept))
    faults = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.struct(
            F.lit(c).alias("field"), F.when(F.col(f"_raw_{c}").isNull(), "missing").otherwise("invalid").alias("problem"),
            F.col(f"_raw_{c}").alias("raw_value")))
        for c in REQUIRED
    ]))
    found = parsed.where(~is_complete()).select("listing_id", F.inline(faults))
    return found.groupBy("listing_id", "field", "problem", "raw_value").agg(F.count("*").alias("copies"))


def drop_incomplete(df: DataFrame, required=REQUIRED) -> DataFrame:
    return df.dropna(subset=list(required))


def clean_listings(raw: DataFrame) -> DataFrame:
    """Parsed, feature-enriched, complete rows, without the learned columns.

    Profiling jobs use this lazy form: none of them needs the luxury flag or
    the status code, so no statistics pass runs before them.
    """
    return drop_incomplete(derive_features(parse_listing_fields(raw)))


def luxury_threshold(parsed: DataFrame, fraction: float = LUXURY_FRACTION) -> float | None:
    """The interpolated quantile of all parsed prices; None without a price."""
    return (exact_quantiles(parsed, "price", [fraction]) or [None])[0]


def status_vocabulary(rows: DataFrame) -> DataFrame:
    """(status, status_encoded, n) of each distinct status: codes from 0 in code-point order, null last.

    The distinct values are counted with map-side combine and numbered where they lie after a
    distributed sort, so their number is not limited.
    """
    counts = rows.groupBy("status").agg(F.count("*").alias("n")).withColumn("_missing", F.col("status").isNull())
    return number_rows(counts, "_missing", "status", out="code").select("status", F.col("code").cast("int").alias("status_encoded"), "n")


def learn_listing_state(parsed: DataFrame) -> ListingState:
    """Luxury threshold and status vocabulary from all parsed rows."""
    return ListingState(luxury_threshold(parsed), StatusCodes.learn(parsed))


def encode_status(df: DataFrame, codes: StatusCodes, out: str = "status_encoded",
                  unseen_code: int | None = None, col: str = "status") -> DataFrame:
    """Integer code of each status from a learned vocabulary.

    NULL gets the vocabulary size; so does an unseen value unless
    ``unseen_code`` says otherwise. Spark broadcasts the vocabulary if it measures it as small.
    """
    lookup = codes.table.select(F.col("status").alias("_status"), F.col("status_encoded").alias("_code"))
    unseen = codes.size if unseen_code is None else unseen_code
    code = F.when(F.col(col).isNull(), F.lit(codes.size)).otherwise(F.coalesce("_code", F.lit(unseen)))
    return df.join(lookup, F.col(col) == F.col("_status"), "left").withColumn(out, code.cast("int")).drop("_status", "_code")


def apply_listing_state(df: DataFrame, state: ListingState) -> DataFrame:
    """Add is_luxury (price at or above the threshold; NULL price gives 0) and status_encoded."""
    if state.luxury_threshold is None:
        lux = F.lit(0)
    else:
        lux = F.when(F.col("price") >= F.lit(float(state.luxury_threshold)), F.lit(1)).otherwise(F.lit(0))
    return encode_status(df.withColumn("is_luxury", lux), state.codes)


def preprocess_listings(raw: DataFrame, state: ListingState | None = None):
    """Clean raw listings: parse, derive, learn the statistics, then drop.

    Returns ``(rows, state)``; rows carry ``PREPROCESSED_COLUMNS`` and
    repeated input rows stay repeated.
    """
    parsed = parse_listing_fields(raw)
    if state is None:
        state = learn_listing_state(parsed)
    enriched = apply_listing_state(derive_features(parsed), state)
    return drop_incomplete(enriched).select(*PREPROCESSED_COLUMNS), state
