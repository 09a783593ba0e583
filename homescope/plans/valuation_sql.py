"""Plain SQL statements of what the valuation jobs return (table ``valuations``)."""

RESIDUALS_CTE = """
residuals AS (
  SELECT valuation_id, model_version, split, actual, predicted,
         predicted - actual AS error, abs(predicted - actual) AS abs_error,
         CASE WHEN actual <> 0 THEN abs(predicted - actual) / actual * 100 END AS pct_error
  FROM valuations
)"""

REGRESSION_METRICS_SQL = """
SELECT model_version, split, count(*) AS n,
       avg((predicted - actual) * (predicted - actual)) AS mse,
       avg(abs(predicted - actual)) AS mae,
       CASE WHEN min(actual) < max(actual)
            THEN 1 - avg((predicted - actual) * (predicted - actual)) / var_pop(actual) END AS r2
FROM valuations GROUP BY model_version, split"""

TEST_MAPE_SQL = """
SELECT model_version,
       100 * avg(CASE WHEN actual <> 0 THEN abs((actual - predicted) / actual) END) AS mape,
       count(*) FILTER (WHERE actual <> 0) AS n_used,
       count(*) FILTER (WHERE actual = 0) AS n_skipped
FROM valuations WHERE split = 'test' GROUP BY model_version"""

VALUATION_RESIDUALS_SQL = f"WITH {RESIDUALS_CTE} SELECT * FROM residuals"

ERROR_SUMMARY_SQL = f"""WITH {RESIDUALS_CTE}
SELECT model_version, count(*) AS n, avg(error) AS bias,
       quantile_cont(abs_error, 0.5) AS median_abs_error,
       quantile_cont(abs_error, 0.95) AS p95_abs_error,
       max(abs_error) AS max_abs_error, avg(pct_error) AS mape
FROM residuals WHERE split = 'test' GROUP BY model_version"""

RANGES_CTE = RESIDUALS_CTE + """,
test AS (SELECT * FROM residuals WHERE split = 'test'),
bounds AS (SELECT model_version, min(actual) AS lo, max(actual) AS hi FROM test GROUP BY model_version),
ranged AS (
  SELECT t.*,
         CASE WHEN b.hi = b.lo THEN 3
              WHEN t.actual <= b.lo + 1.0 * (b.hi - b.lo) / 5 THEN 1
              WHEN t.actual <= b.lo + 2.0 * (b.hi - b.lo) / 5 THEN 2
              WHEN t.actual <= b.lo + 3.0 * (b.hi - b.lo) / 5 THEN 3
              WHEN t.actual <= b.lo + 4.0 * (b.hi - b.lo) / 5 THEN 4
              ELSE 5 END AS range_order
  FROM test t JOIN bounds b ON t.model_version = b.model_version
),
labelled AS (
  SELECT *, ['Low', 'Med-Low', 'Medium', 'Med-High', 'High'][range_order] AS price_range FROM ranged
)"""

PRICE_RANGE_BINS_SQL = f"""WITH {RANGES_CTE}
SELECT valuation_id, model_version, actual, price_range FROM labelled"""

ERROR_BY_PRICE_RANGE_SQL = f"""WITH {RANGES_CTE}
SELECT model_version, price_range, CAST(range_order AS INTEGER) AS range_order, count(*) AS n,
       avg(pct_error) AS mape
FROM labelled GROUP BY model_version, price_range, range_order"""

MODEL_SCORECARD_SQL = f"""WITH {RESIDUALS_CTE},
m AS ({REGRESSION_METRICS_SQL}),
p AS ({TEST_MAPE_SQL}),
e AS (
  SELECT model_version, avg(error) AS bias,
         quantile_cont(abs_error, 0.5) AS median_abs_error,
         quantile_cont(abs_error, 0.95) AS p95_abs_error, max(abs_error) AS max_abs_error
  FROM residuals WHERE split = 'test' GROUP BY model_version
),
v AS (SELECT DISTINCT model_version FROM valuations)
SELECT v.model_version, tr.mse AS train_mse, tr.r2 AS train_r2, te.n AS test_n, te.mse AS test_mse,
       te.r2 AS test_r2, te.mae AS test_mae, p.mape AS test_mape, e.bias, e.median_abs_error,
       e.p95_abs_error, e.max_abs_error
FROM v
LEFT JOIN m tr ON tr.model_version = v.model_version AND tr.split = 'train'
LEFT JOIN m te ON te.model_version = v.model_version AND te.split = 'test'
LEFT JOIN p ON p.model_version = v.model_version
LEFT JOIN e ON e.model_version = v.model_version"""
