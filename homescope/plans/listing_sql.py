"""Plain SQL statements of what the listing jobs return.

Each constant states one job's result in portable SQL over a table named
``listings`` (DuckDB dialect: ``regexp_matches``, ``quantile_cont``, ``md5``).
Tests run them in DuckDB against the same Parquet files and compare.
"""

NUMBER_RE = r"'^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$'"


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, {NUMBER_RE}) THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


PARSED_LISTINGS_CTE = f"""
parsed AS (
  SELECT listing_id,
         {_num("replace(replace(price, '$', ''), ',', '')")} AS price,
         {_num("beds")} AS beds,
         {_num("baths")} AS baths,
         {_num("sqft")} AS sqft,
         CASE WHEN days_on_market = 'Listed' THEN 0.0
              ELSE coalesce({_num("days_on_market")}, 0.0) END AS days_on_market,
         status
  FROM listings
)"""

DERIVED_CTE = PARSED_LISTINGS_CTE + """,
derived AS (
  SELECT *,
         CASE WHEN sqft <> 0 THEN price / sqft END AS price_per_sqft,
         beds / CASE WHEN baths = 0 THEN 0.5 ELSE baths END AS bed_bath_ratio,
         beds + baths AS total_rooms,
         sqft / CASE WHEN beds + baths = 0 THEN 1.0 ELSE beds + baths END AS sqft_per_room,
         CASE WHEN days_on_market <= 1 THEN 1 ELSE 0 END AS is_new_listing,
         CASE WHEN days_on_market > -1 THEN ln(1 + days_on_market) END AS days_on_market_log,
         CASE WHEN sqft IS NULL OR sqft <= 0 THEN NULL
              WHEN sqft <= 1500 THEN 'Small' WHEN sqft <= 2500 THEN 'Medium'
              WHEN sqft <= 3500 THEN 'Large' ELSE 'XLarge' END AS size_category,
         CASE WHEN sqft IS NULL OR sqft <= 0 THEN -1
              WHEN sqft <= 1500 THEN 0 WHEN sqft <= 2500 THEN 1
              WHEN sqft <= 3500 THEN 2 ELSE 3 END AS size_category_encoded,
         beds * sqft AS bed_sqft_interaction,
         baths * sqft AS bath_sqft_interaction
  FROM parsed
),
kept AS (
  SELECT * FROM derived
  WHERE price IS NOT NULL AND beds IS NOT NULL AND baths IS NOT NULL AND sqft IS NOT NULL
)"""

PREPROCESSED_CTE = DERIVED_CTE + """,
threshold AS (SELECT quantile_cont(price, 0.75) AS p75 FROM parsed),
vocab AS (
  SELECT status, CAST(row_number() OVER (ORDER BY status) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT status FROM parsed WHERE status IS NOT NULL)
),
preprocessed AS (
  SELECT d.listing_id, d.price, d.beds, d.baths, d.sqft, d.days_on_market, d.status,
         d.price_per_sqft, d.bed_bath_ratio, d.total_rooms, d.sqft_per_room, d.is_new_listing,
         d.days_on_market_log, d.size_category, d.size_category_encoded,
         CASE WHEN d.price >= t.p75 THEN 1 ELSE 0 END AS is_luxury,
         d.bed_sqft_interaction, d.bath_sqft_interaction,
         CAST(CASE WHEN d.status IS NULL THEN (SELECT count(*) FROM vocab) ELSE v.code END AS INTEGER)
           AS status_encoded
  FROM derived d CROSS JOIN threshold t LEFT JOIN vocab v ON d.status = v.status
  WHERE d.price IS NOT NULL AND d.beds IS NOT NULL AND d.baths IS NOT NULL AND d.sqft IS NOT NULL
)"""

PARSE_LISTING_FIELDS_SQL = f"WITH {PARSED_LISTINGS_CTE} SELECT * FROM parsed"

LISTING_RATIOS_SQL = f"""WITH {DERIVED_CTE}
SELECT listing_id, price_per_sqft, bed_bath_ratio, total_rooms, sqft_per_room,
       bed_sqft_interaction, bath_sqft_interaction
FROM derived"""

MARKET_TIMING_FEATURES_SQL = f"""WITH {DERIVED_CTE}
SELECT listing_id, days_on_market, is_new_listing, days_on_market_log FROM derived"""

SIZE_CATEGORIES_SQL = f"""WITH {DERIVED_CTE}
SELECT listing_id, sqft, size_category, size_category_encoded FROM derived"""

LUXURY_THRESHOLD_SQL = f"""WITH {PARSED_LISTINGS_CTE},
t AS (SELECT quantile_cont(price, 0.75) AS p75, count(price) AS n FROM parsed)
SELECT t.p75 AS price_p75, t.n AS priced_rows,
       (SELECT count(*) FROM parsed WHERE price >= t.p75) AS luxury_rows
FROM t"""

STATUS_CODES_SQL = f"""WITH {PARSED_LISTINGS_CTE},
counts AS (SELECT status, count(*) AS n FROM parsed GROUP BY status)
SELECT status,
       CAST(CASE WHEN status IS NULL THEN (SELECT count(*) FROM counts WHERE status IS NOT NULL)
            ELSE row_number() OVER (ORDER BY status NULLS LAST) - 1 END AS INTEGER) AS status_encoded,
       n
FROM counts"""

PREPROCESS_LISTINGS_SQL = f"WITH {PREPROCESSED_CTE} SELECT * FROM preprocessed"

CLEANING_SUMMARY_SQL = f"""WITH {DERIVED_CTE}
SELECT (SELECT count(*) FROM parsed) - count(*) AS rows_removed, count(*) AS rows_kept,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
       quantile_cont(price, 0.5) AS median_price
FROM kept"""

DESCRIBE_PRICE_SQL = f"""WITH {DERIVED_CTE}
SELECT count(price) AS count, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
       quantile_cont(price, 0.75) AS p75, max(price) AS max
FROM kept"""

COLUMN_RANGES_SQL = f"""WITH {DERIVED_CTE}
SELECT 'beds' AS column_name, min(beds) AS min_value, max(beds) AS max_value FROM kept
UNION ALL SELECT 'baths', min(baths), max(baths) FROM kept
UNION ALL SELECT 'sqft', min(sqft), max(sqft) FROM kept
UNION ALL SELECT 'days_on_market', min(days_on_market), max(days_on_market) FROM kept"""

STATUS_COUNTS_SQL = f"""WITH {DERIVED_CTE}
SELECT status, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, status) AS INTEGER) AS rank
FROM kept WHERE status IS NOT NULL GROUP BY status"""

SIZE_CATEGORY_COUNTS_SQL = f"""WITH {DERIVED_CTE},
labels(size_category, ord) AS (VALUES ('Small', 0), ('Medium', 1), ('Large', 2), ('XLarge', 3)),
counts AS (SELECT size_category, count(*) AS n FROM kept GROUP BY size_category)
SELECT l.size_category, coalesce(c.n, 0) AS n,
       CAST(row_number() OVER (ORDER BY coalesce(c.n, 0) DESC, l.ord) AS INTEGER) AS rank
FROM labels l LEFT JOIN counts c ON l.size_category = c.size_category"""

CORRELATION_COLUMNS = (
    "price", "beds", "baths", "sqft", "days_on_market", "price_per_sqft",
    "bed_bath_ratio", "total_rooms", "sqft_per_room", "days_on_market_log",
    "bed_sqft_interaction",
)


def _pair(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    if a == b:
        return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN min({a}) < max({a}) THEN 1.0 END AS corr FROM kept WHERE {both}")
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
            f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN "
            f"greatest(-1.0, least(1.0, covar_samp({a}, {b}) / "
            f"(stddev_samp({a}) * stddev_samp({b})))) END AS corr FROM kept WHERE {both}")


CORRELATION_MATRIX_SQL = f"WITH {DERIVED_CTE}\n" + "\nUNION ALL ".join(
    _pair(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)

PRICE_CORRELATIONS_SQL = f"""WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT col_b AS feature, abs(corr) AS abs_corr,
       CAST(row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, col_b) AS INTEGER) AS rank
FROM m WHERE col_a = 'price' AND col_b <> 'price'"""

MODEL_FEATURES = (
    "beds", "baths", "sqft", "days_on_market", "status_encoded", "bed_bath_ratio", "total_rooms",
    "sqft_per_room", "is_new_listing", "days_on_market_log", "size_category_encoded", "is_luxury",
    "bed_sqft_interaction", "bath_sqft_interaction",
)

FEATURE_MEDIANS_SQL = f"WITH {PREPROCESSED_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, quantile_cont(CAST({f} AS DOUBLE), 0.5) AS median, "
    f"count({f}) AS non_null FROM preprocessed"
    for f in MODEL_FEATURES
)

_INT_FEATURES = ("status_encoded", "is_new_listing", "size_category_encoded", "is_luxury")

PREPARED_CTE = PREPROCESSED_CTE + ",\nmedians AS (SELECT " + ", ".join(
    f"quantile_cont({f}, 0.5) AS m_{f}" for f in MODEL_FEATURES if f not in _INT_FEATURES
) + " FROM preprocessed),\nprepared AS (SELECT listing_id, price, " + ", ".join(
    f if f in _INT_FEATURES else f"coalesce({f}, m_{f}) AS {f}" for f in MODEL_FEATURES
) + " FROM preprocessed CROSS JOIN medians)"

PREPARE_FEATURES_SQL = f"WITH {PREPARED_CTE} SELECT * FROM prepared"

BINNED_CTE = PREPARED_CTE + """,
nq AS (SELECT count(*) AS n, least(5, count(*) // 10) AS q FROM prepared),
all_edges AS (
  SELECT CASE nq.q
           WHEN 5 THEN quantile_cont(p.price, [0.0, 1.0 / 5, 2.0 / 5, 3.0 / 5, 4.0 / 5, 1.0])
           WHEN 4 THEN quantile_cont(p.price, [0.0, 1.0 / 4, 2.0 / 4, 3.0 / 4, 1.0])
           WHEN 3 THEN quantile_cont(p.price, [0.0, 1.0 / 3, 2.0 / 3, 1.0])
           WHEN 2 THEN quantile_cont(p.price, [0.0, 1.0 / 2, 1.0])
         END AS es
  FROM prepared p, nq GROUP BY nq.q
),
edges AS (SELECT DISTINCT unnest(es) AS e FROM all_edges),
inner_edges AS (
  SELECT e FROM edges WHERE e > (SELECT min(e) FROM edges) AND e < (SELECT max(e) FROM edges)
),
binned AS (
  SELECT p.listing_id, p.price,
         CAST((SELECT count(*) FROM inner_edges ie WHERE ie.e < p.price) AS INTEGER) AS price_bin
  FROM prepared p
)"""

PRICE_QUANTILE_BINS_SQL = f"WITH {BINNED_CTE} SELECT listing_id, price, price_bin FROM binned"

SPLIT_CTE = BINNED_CTE + """,
sizes AS (SELECT price_bin, count(*) AS nb FROM binned GROUP BY price_bin),
total AS (SELECT sum(nb) AS n, CAST(ceil(0.2 * sum(nb)) AS BIGINT) AS t, count(*) AS bins FROM sizes),
base AS (
  SELECT s.price_bin, s.nb, (t.t * s.nb) // t.n AS fl, (t.t * s.nb) % t.n AS rem, t.t, t.bins
  FROM sizes s CROSS JOIN total t
),
ranked_rem AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, price_bin) AS rr,
         t - sum(fl) OVER () AS leftover FROM base
),
quota AS (
  SELECT price_bin, CASE WHEN bins = 1 THEN t ELSE fl + CASE WHEN rr <= leftover THEN 1 ELSE 0 END END AS q
  FROM ranked_rem
),
keyed AS (
  SELECT b.*, ('0x' || substr(md5('42:split:' || CAST(b.listing_id AS VARCHAR)), 1, 15))::BIGINT AS ok,
         (SELECT bins FROM total) AS bins
  FROM binned b
),
split AS (
  SELECT k.listing_id, k.price, k.price_bin,
         CASE WHEN row_number() OVER (
                PARTITION BY CASE WHEN k.bins = 1 THEN 0 ELSE k.price_bin END ORDER BY k.ok, k.listing_id
              ) <= qu.q THEN 'test' ELSE 'train' END AS split
  FROM keyed k JOIN quota qu ON qu.price_bin = k.price_bin
)"""

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT listing_id, price, price_bin, split FROM split"

ASSIGN_FOLDS_SQL = f"""WITH {SPLIT_CTE},
train AS (SELECT * FROM split WHERE split = 'train'),
m AS (SELECT count(*) AS m, least(5, count(*) // 10 + 2) AS k FROM train),
ordered AS (
  SELECT t.listing_id,
         row_number() OVER (ORDER BY ('0x' || substr(md5('42:fold:' || CAST(t.listing_id AS VARCHAR)), 1, 15))::BIGINT,
                                     t.listing_id) - 1 AS r
  FROM train t
),
bounds AS (
  SELECT i AS fold,
         i * (m // k) + least(i, m % k) AS lo,
         (i + 1) * (m // k) + least(i + 1, m % k) AS hi, k
  FROM m, range(0, 5) r(i) WHERE i < k
)
SELECT o.listing_id, CAST(b.fold AS INTEGER) AS fold, CAST(b.k AS INTEGER) AS folds
FROM ordered o JOIN bounds b ON o.r >= b.lo AND o.r < b.hi"""

_RAW_FIELDS = ("price", "beds", "baths", "sqft")

REJECTED_LISTINGS_SQL = "WITH counted AS (SELECT listing_id, price, beds, baths, sqft FROM listings)," + f"""
numbers AS (
  SELECT *, {_num("replace(replace(price, '$', ''), ',', '')")} AS price_n, {_num("beds")} AS beds_n,
         {_num("baths")} AS baths_n, {_num("sqft")} AS sqft_n FROM counted
)""" + "\nUNION ALL ".join(
    f""" SELECT listing_id, '{c}' AS field, CASE WHEN {c} IS NULL THEN 'missing' ELSE 'invalid' END AS problem,
    {c} AS raw_value, count(*) AS copies FROM numbers WHERE {c}_n IS NULL GROUP BY listing_id, {c}""" for c in _RAW_FIELDS)

MONTHLY_SALES_REPORT_SQL = f"""WITH {PARSED_LISTINGS_CTE},
latest AS (
  SELECT * FROM sale_valuations QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY sold_at DESC, valuation_id DESC) = 1
),
asked AS (SELECT DISTINCT p.listing_id, p.price, l.postal_code, l.listed_at FROM parsed p JOIN listings l USING (listing_id)),
homes AS (
  SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, postal_code, sale_price, sale_price / price AS ratio,
         (epoch_us(sold_at) - epoch_us(listed_at)) / 86400000000.0 AS days
  FROM latest JOIN asked USING (listing_id) WHERE price > 0 AND sale_price > 0
),
both_levels AS (SELECT * FROM homes UNION ALL SELECT * REPLACE ('All' AS postal_code) FROM homes)
SELECT month, postal_code, count(*) AS n_sold, median(sale_price) AS median_sale_price,
       median(ratio) AS median_sale_to_asking, median(days) AS median_days_to_sell
FROM both_levels GROUP BY month, postal_code"""
