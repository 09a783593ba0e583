"""Plain SQL statements of what the request and band jobs return.

Tables: ``price_requests`` and ``tree_predictions`` (DuckDB dialect).
"""

from homescope.plans.listing_sql import PREPROCESSED_CTE

WHOLE_RE = r"'^ *[+-]?[0-9]+ *$'"
NUMBER_RE = r"'^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$'"


def _whole(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {WHOLE_RE}) THEN TRY_CAST(trim({c}) AS INTEGER) END"


VALIDATED_CTE = f"""
typed AS (
  SELECT request_id, beds AS raw_beds, baths AS raw_baths, sqft AS raw_sqft,
         days_on_market AS raw_days, status AS raw_status,
         {_whole("beds")} AS t_beds,
         CASE WHEN regexp_matches(baths, {NUMBER_RE}) THEN TRY_CAST(trim(baths) AS DOUBLE) END AS t_baths,
         {_whole("sqft")} AS t_sqft,
         {_whole("days_on_market")} AS t_days
  FROM price_requests
),
checked AS (
  SELECT *,
         CASE WHEN raw_beds IS NULL THEN 'missing' WHEN t_beds IS NULL THEN 'invalid'
              WHEN raw_baths IS NULL THEN 'missing' WHEN t_baths IS NULL THEN 'invalid'
              WHEN raw_sqft IS NULL THEN 'missing' WHEN t_sqft IS NULL THEN 'invalid'
              WHEN raw_days IS NOT NULL AND t_days IS NULL THEN 'invalid' END AS error_kind,
         CASE WHEN raw_beds IS NULL OR t_beds IS NULL THEN 'beds'
              WHEN raw_baths IS NULL OR t_baths IS NULL THEN 'baths'
              WHEN raw_sqft IS NULL OR t_sqft IS NULL THEN 'sqft'
              WHEN raw_days IS NOT NULL AND t_days IS NULL THEN 'days_on_market' END AS error_field
  FROM typed
),
validated AS (
  SELECT request_id,
         CASE WHEN error_kind IS NULL THEN t_beds END AS beds,
         CASE WHEN error_kind IS NULL THEN t_baths END AS baths,
         CASE WHEN error_kind IS NULL THEN t_sqft END AS sqft,
         CASE WHEN error_kind IS NULL THEN coalesce(t_days, 0) END AS days_on_market,
         CASE WHEN error_kind IS NULL THEN coalesce(raw_status, 'ACTIVE') END AS status,
         error_kind, error_field,
         coalesce(error_kind IS NULL
                  AND t_beds BETWEEN 1 AND 10
                  AND t_baths BETWEEN 1 AND 10 AND t_baths * 2 = floor(t_baths * 2)
                  AND t_sqft BETWEEN 500 AND 10000
                  AND coalesce(t_days, 0) BETWEEN 0 AND 365, false) AS in_range
  FROM checked
)"""

VALIDATE_REQUESTS_SQL = f"WITH {VALIDATED_CTE} SELECT * FROM validated"

REQUEST_FEATURES_SQL = f"""WITH {VALIDATED_CTE},
v AS (SELECT * FROM validated WHERE error_kind IS NULL)
SELECT request_id,
       CAST(beds AS DOUBLE) AS beds, baths, CAST(sqft AS DOUBLE) AS sqft,
       CAST(days_on_market AS DOUBLE) AS days_on_market,
       CASE WHEN status = 'ACTIVE' THEN 0.0 ELSE 1.0 END AS status_encoded,
       CASE WHEN baths > 0 THEN beds / baths ELSE CAST(beds AS DOUBLE) END AS bed_bath_ratio,
       beds + baths AS total_rooms,
       CASE WHEN beds + baths > 0 THEN sqft / (beds + baths) ELSE CAST(sqft AS DOUBLE) END AS sqft_per_room,
       CASE WHEN days_on_market <= 1 THEN 1.0 ELSE 0.0 END AS is_new_listing,
       CASE WHEN days_on_market > -1 THEN ln(1 + days_on_market) END AS days_on_market_log,
       CASE WHEN sqft <= 1500 THEN 0.0 WHEN sqft <= 2500 THEN 1.0 WHEN sqft <= 3500 THEN 2.0 ELSE 3.0 END
         AS size_category_encoded,
       0.0 AS is_luxury,
       CAST(beds AS DOUBLE) * sqft AS bed_sqft_interaction,
       baths * sqft AS bath_sqft_interaction
FROM v"""

BAND_CTE = """
band AS (
  SELECT request_id, model_version, CAST(len(tree_predictions) AS INTEGER) AS n_trees,
         CASE WHEN len(tree_predictions) > 0 THEN list_avg(tree_predictions) END AS predicted_price,
         CASE WHEN len(tree_predictions) > 0 THEN list_stddev_pop(tree_predictions) END AS prediction_std
  FROM tree_predictions
),
banded AS (
  SELECT *, predicted_price - 1.96 * prediction_std AS ci_low,
         predicted_price + 1.96 * prediction_std AS ci_high
  FROM band
)"""

PREDICTION_BAND_SQL = f"WITH {BAND_CTE} SELECT * FROM banded"


def _dollars(c: str) -> str:
    return f"'$' || format('{{:,}}', CAST(trunc({c}) AS BIGINT))"


FORMAT_ESTIMATES_SQL = f"""WITH {BAND_CTE}
SELECT request_id, {_dollars("predicted_price")} AS price_text, {_dollars("ci_low")} AS low_text,
       {_dollars("ci_high")} AS high_text, {_dollars("prediction_std")} AS std_text
FROM banded WHERE n_trees > 0"""

PREDICTION_BAND_STREAM_SQL = f"""WITH {BAND_CTE}
SELECT *,
       CASE WHEN n_trees > 0 THEN {_dollars("predicted_price")} END AS price_text,
       CASE WHEN n_trees > 0 THEN {_dollars("ci_low")} END AS low_text,
       CASE WHEN n_trees > 0 THEN {_dollars("ci_high")} END AS high_text,
       CASE WHEN n_trees > 0 THEN {_dollars("prediction_std")} END AS std_text
FROM banded"""

REQUEST_ERROR_COUNTS_SQL = f"""WITH {VALIDATED_CTE}
SELECT error_kind, error_field, count(*) AS n,
       count(*) FILTER (WHERE NOT in_range AND error_kind IS NULL) AS out_of_range
FROM validated GROUP BY error_kind, error_field"""


COMPARABLE_LISTINGS_SQL = f"""
WITH {PREPROCESSED_CTE},
requests AS (SELECT DISTINCT request_id, beds, baths, sqft FROM ({VALIDATE_REQUESTS_SQL}) WHERE error_kind IS NULL),
offers AS (SELECT DISTINCT listing_id, price, beds, baths, sqft FROM preprocessed WHERE price > 0),
ranked AS (
  SELECT r.request_id, o.listing_id, o.price, o.sqft, abs(o.sqft - r.sqft) AS sqft_diff,
         CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY abs(o.sqft - r.sqft), o.listing_id) AS INTEGER) AS comp_rank
  FROM requests r JOIN offers o ON r.beds = o.beds AND r.baths = o.baths)
SELECT request_id, comp_rank, listing_id, price, sqft, sqft_diff FROM ranked WHERE comp_rank <= 5
"""
