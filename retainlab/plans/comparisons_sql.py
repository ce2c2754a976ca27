"""Reference SQL (DuckDB) of the comparison queries, over views named after the tables."""

from retainlab.functions.tokens import MISSING_TOKENS
from retainlab.sources.founders import NUMERIC_COLUMNS, STRING_COLUMNS

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _number(c: str) -> str:
    return f"""
SELECT '{c}' AS column_name, max(abs(train - test)) AS distance, NULL::DOUBLE AS unseen_share FROM (
  SELECT sum(t) OVER (ORDER BY v) / sum(t) OVER () AS train, sum(s) OVER (ORDER BY v) / sum(s) OVER () AS test FROM (
    SELECT v, sum(t) AS t, sum(1 - t) AS s FROM (
      SELECT {c}::DOUBLE AS v, 1 AS t FROM founder_train UNION ALL SELECT {c}::DOUBLE, 0 FROM founder_test
    ) WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY v))"""


def _text(c: str) -> str:
    return f"""
SELECT '{c}' AS column_name, sum(abs(t / all_t - s / all_s)) / 2 AS distance, sum(CASE WHEN t = 0 THEN s ELSE 0 END) / any_value(all_s) AS unseen_share FROM (
  SELECT *, sum(t) OVER () AS all_t, sum(s) OVER () AS all_s FROM (
    SELECT v, sum(t) AS t, sum(1 - t) AS s FROM (
      SELECT {c} AS v, 1 AS t FROM founder_train UNION ALL SELECT {c}, 0 FROM founder_test
    ) WHERE v NOT IN ({_TOKENS}) GROUP BY v))"""


def _nulls(c: str, table: str) -> str:
    missing = f"isnan({c}::DOUBLE)" if c in NUMERIC_COLUMNS else f"{c} IN ({_TOKENS})"
    return f"(SELECT avg(CASE WHEN {c} IS NULL OR {missing} THEN 1.0 ELSE 0.0 END) FROM {table})"


TRAIN_TEST_DRIFT_REPORT_SQL = f"""
WITH found AS ({" UNION ALL ".join([*map(_number, NUMERIC_COLUMNS), *map(_text, STRING_COLUMNS)])}),
nulls AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {_nulls(c, 'founder_train')} AS a, {_nulls(c, 'founder_test')} AS b" for c in [*NUMERIC_COLUMNS, *STRING_COLUMNS])})
SELECT column_name, distance, a AS null_share_train, b AS null_share_test, unseen_share,
  row_number() OVER (ORDER BY round(distance, 9) DESC NULLS LAST, column_name)::INTEGER AS rank
FROM nulls JOIN found USING (column_name)
"""

TENURE_SURVIVAL_CURVE_SQL = """
WITH units AS (
  SELECT years_with_startup AS tenure, working_overtime, (retention_status = 'Left')::INTEGER AS y FROM founder_train
  WHERE retention_status IN ('Left', 'Stayed')
  QUALIFY row_number() OVER (PARTITION BY founder_id ORDER BY recorded_at DESC, retention_status,
    years_with_startup DESC NULLS LAST, working_overtime DESC NULLS LAST) = 1
), grouped AS (
  SELECT 'all' AS working_overtime, tenure, y FROM units UNION ALL
  SELECT working_overtime, tenure, y FROM units WHERE working_overtime IN ('Yes', 'No')
), counts AS (
  SELECT working_overtime, tenure, sum(y)::BIGINT AS n_left, sum(1 - y)::BIGINT AS n_stayed FROM grouped WHERE tenure IS NOT NULL GROUP BY ALL
), risk AS (
  SELECT *, sum(n_left + n_stayed) OVER (PARTITION BY working_overtime ORDER BY tenure DESC)::BIGINT AS at_risk FROM counts
)
SELECT working_overtime, tenure, at_risk, n_left, n_stayed,
  product(1 - n_left / at_risk) OVER (PARTITION BY working_overtime ORDER BY tenure) AS survival
FROM risk
"""
