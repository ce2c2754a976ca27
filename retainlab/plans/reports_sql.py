"""Reference SQL (DuckDB dialect) for the profiling reports, over views named after the tables.

Each constant states what the matching function in ``reports`` returns, written
independently as plain SQL, so tests can compare the two.
"""

from __future__ import annotations

from retainlab.functions.tokens import MISSING_TOKENS
from retainlab.sources.founders import FOUNDER_TRAIN_SCHEMA, NUMERIC_COLUMNS, STRING_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _clean_select(schema) -> str:
    parts = []
    for f in schema.fields:
        t = f.dataType.simpleString()
        if t == "string":
            parts.append(f"CASE WHEN {f.name} IN ({_TOKENS}) THEN NULL ELSE {f.name} END AS {f.name}")
        elif t == "double":
            parts.append(f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            parts.append(f.name)
    return ",\n  ".join(parts)


# Founder training rows with missing tokens and NaN as NULL.
CLEAN_TRAIN_CTE = f"ft AS (SELECT\n  {_clean_select(FOUNDER_TRAIN_SCHEMA)}\nFROM founder_train)"

_STR_UNPIVOT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, retention_status FROM ft" for c in STRING_COLUMNS)
_NUM_UNPIVOT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM ft" for c in NUMERIC_COLUMNS)

LABEL_CROSSTAB_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
long AS ({_STR_UNPIVOT})
SELECT column_name, level, retention_status, COUNT(*)::BIGINT AS n
FROM long WHERE level IS NOT NULL AND retention_status IS NOT NULL
GROUP BY ALL
"""

CLASS_RATES_SQL = f"""
WITH ct AS ({LABEL_CROSSTAB_SQL})
SELECT column_name, level, retention_status, n,
       n / SUM(n) OVER (PARTITION BY column_name, level) AS share
FROM ct
"""

CHI_SQUARE_TESTS_SQL = f"""
WITH ct AS ({LABEL_CROSSTAB_SQL}),
rt AS (SELECT column_name, level, SUM(n) AS rt FROM ct GROUP BY ALL),
kt AS (SELECT column_name, retention_status, SUM(n) AS kt FROM ct GROUP BY ALL),
shape AS (
  SELECT r.column_name, r.n, r.levels, k.classes, (r.levels - 1) * (k.classes - 1) AS dof
  FROM (SELECT column_name, SUM(rt) AS n, COUNT(*) AS levels FROM rt GROUP BY ALL) r
  JOIN (SELECT column_name, COUNT(*) AS classes FROM kt GROUP BY ALL) k USING (column_name)),
grid AS (
  SELECT rt.column_name, rt.level, kt.retention_status, COALESCE(ct.n, 0) AS o,
         rt.rt * kt.kt / shape.n AS e, shape.dof
  FROM rt JOIN kt USING (column_name) JOIN shape USING (column_name)
  LEFT JOIN ct ON ct.column_name = rt.column_name AND ct.level = rt.level
              AND ct.retention_status = kt.retention_status)
SELECT s.column_name, s.n::BIGINT AS n, s.levels::INT AS levels, s.classes::INT AS classes, s.dof::INT AS dof,
       (SELECT SUM(CASE WHEN g.dof = 1 THEN POWER(GREATEST(ABS(g.o - g.e) - 0.5, 0), 2) / g.e
                        ELSE POWER(g.o - g.e, 2) / g.e END)
        FROM grid g WHERE g.column_name = s.column_name) AS chi2
FROM shape s
"""

CRAMERS_V_RANKING_SQL = f"""
WITH chi AS ({CHI_SQUARE_TESTS_SQL}),
v AS (
  SELECT column_name,
         CASE WHEN LEAST(levels - POWER(levels - 1, 2) / (n - 1), classes - POWER(classes - 1, 2) / (n - 1)) - 1 <= 0
              THEN 0.0
              ELSE SQRT(GREATEST(0, chi2 / n - (classes - 1) * (levels - 1) / (n - 1))
                        / (LEAST(levels - POWER(levels - 1, 2) / (n - 1),
                                 classes - POWER(classes - 1, 2) / (n - 1)) - 1)) END AS v
  FROM chi)
SELECT column_name, v, (ROW_NUMBER() OVER (ORDER BY v DESC, column_name))::INT AS rank, v > 0.05 AS above_noise
FROM v
"""

_HEALTH_PARTS = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"COUNT({f.name})::BIGINT AS non_null, COUNT(DISTINCT {f.name})::BIGINT AS n_distinct FROM ft"
    for f in FOUNDER_TRAIN_SCHEMA.fields)

DATA_HEALTH_REPORT_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
per AS ({_HEALTH_PARTS}),
tot AS (SELECT COUNT(*) AS rows FROM ft),
dup AS (SELECT COALESCE(SUM(k - 1), 0) AS d FROM (SELECT {", ".join(f.name for f in FOUNDER_TRAIN_SCHEMA.fields)}, COUNT(*) AS k FROM ft GROUP BY ALL))
SELECT column_name, data_type, non_null, (rows - non_null)::BIGINT AS nulls,
       100.0 * (rows - non_null) / rows AS null_percent, n_distinct, rows::BIGINT AS row_count,
       d::BIGINT AS duplicate_rows
FROM per, tot, dup
"""

_NULL_PARTS = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, COUNT(*) - COUNT({f.name}) AS nulls, COUNT(*) AS rows FROM ft"
    for f in FOUNDER_TRAIN_SCHEMA.fields)

MISSING_REPORT_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
nc AS ({_NULL_PARTS})
SELECT column_name, nulls::BIGINT AS nulls, 100.0 * nulls / rows AS percent,
       (ROW_NUMBER() OVER (ORDER BY nulls DESC, column_name))::INT AS rank
FROM nc WHERE nulls > 0
"""

DUPLICATE_COUNT_SQL = """
WITH g AS (SELECT founder_id, COUNT(*) AS k FROM founder_train GROUP BY ALL)
SELECT (SELECT COALESCE(SUM(k - 1), 0) FROM g)::BIGINT AS duplicate_rows,
       (SELECT COUNT(*) FROM (SELECT founder_id FROM g GROUP BY founder_id HAVING COUNT(*) > 1))::BIGINT
         AS repeated_ids
""".replace("SELECT founder_id, COUNT(*) AS k FROM founder_train GROUP BY ALL",
            "SELECT " + ", ".join(f.name for f in FOUNDER_TRAIN_SCHEMA.fields)
            + ", COUNT(*) AS k FROM founder_train GROUP BY ALL")

CLASS_BALANCE_SQL = f"""
WITH {CLEAN_TRAIN_CTE}
SELECT retention_status, COUNT(*)::BIGINT AS n, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent
FROM ft WHERE retention_status IS NOT NULL GROUP BY retention_status
"""

NUMERIC_SUMMARY_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
long AS ({_NUM_UNPIVOT})
SELECT column_name, COUNT(value)::BIGINT AS n, AVG(value) AS mean, STDDEV_SAMP(value) AS sd, MIN(value) AS min,
       QUANTILE_CONT(value, 0.25) AS q1, QUANTILE_CONT(value, 0.5) AS median, QUANTILE_CONT(value, 0.75) AS q3,
       MAX(value) AS max
FROM long GROUP BY column_name
"""

SKEW_KURTOSIS_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
long AS ({_NUM_UNPIVOT}),
mu AS (SELECT column_name, AVG(value) AS m FROM long GROUP BY ALL),
mom AS (
  SELECT l.column_name, COUNT(l.value)::DOUBLE AS n, AVG(POWER(l.value - mu.m, 2)) AS m2,
         AVG(POWER(l.value - mu.m, 3)) AS m3, AVG(POWER(l.value - mu.m, 4)) AS m4
  FROM long l JOIN mu USING (column_name) WHERE l.value IS NOT NULL GROUP BY ALL)
SELECT column_name, n::BIGINT AS n,
       CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE m3 / POWER(m2, 1.5) * SQRT(n * (n - 1)) / (n - 2) END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
FROM mom
"""

TRANSFORM_ADVICE_SQL = f"""
WITH sk AS ({SKEW_KURTOSIS_SQL})
SELECT column_name, skewness,
       CASE WHEN ABS(skewness) > 1 THEN 'log' WHEN ABS(skewness) > 0.5 THEN 'moderate' ELSE 'none' END AS advice,
       (ROW_NUMBER() OVER (ORDER BY ABS(skewness) DESC NULLS LAST, column_name))::INT AS rank,
       COALESCE(ABS(skewness) > 1, FALSE) AS selected
FROM sk
"""

_PAIRS = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, "
    f"CASE WHEN REGR_COUNT({y}, {x}) < 2 OR REGR_SXX({y}, {x}) <= 0 OR REGR_SYY({y}, {x}) <= 0 THEN NULL "
    + ("ELSE 1.0 END" if x == y else f"ELSE REGR_SXY({y}, {x}) / SQRT(REGR_SXX({y}, {x}) * REGR_SYY({y}, {x})) END")
    + f" AS r, REGR_COUNT({y}, {x})::BIGINT AS n_pairs FROM ft"
    for x in NUMERIC_COLUMNS for y in NUMERIC_COLUMNS)

CORRELATION_MATRIX_SQL = f"""
WITH {CLEAN_TRAIN_CTE}
{_PAIRS}
"""

TOP_CATEGORIES_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
long AS ({_STR_UNPIVOT.replace("retention_status FROM ft", "NULL AS r FROM ft")}
         UNION ALL SELECT 'retention_status', retention_status, NULL FROM ft),
c AS (SELECT column_name, level AS value, COUNT(*) AS n FROM long WHERE level IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank FROM c)
SELECT column_name, rank::INT AS rank, value, n::BIGINT AS n FROM r WHERE rank <= 5
"""

SELECT_LOW_CARDINALITY_COLUMNS_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
long AS ({_STR_UNPIVOT})
SELECT column_name, COUNT(DISTINCT level)::BIGINT AS n_distinct FROM long GROUP BY column_name
HAVING COUNT(DISTINCT level) < 20
"""

RETENTION_BY_STARTUP_SQL = """
WITH lab AS (
  SELECT startup_id, CASE retention_status WHEN 'Left' THEN 1 WHEN 'Stayed' THEN 0 END AS y FROM founder_train),
g AS (SELECT startup_id, COUNT(*) AS n, SUM(y) AS n_left FROM lab WHERE y IS NOT NULL GROUP BY startup_id)
SELECT startup_id, n::BIGINT AS n, n_left::BIGINT AS n_left, n_left / n AS left_rate,
       (ROW_NUMBER() OVER (ORDER BY n_left / n DESC, n DESC, startup_id))::INT AS rank
FROM g
"""

HISTOGRAMS_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
long AS ({_NUM_UNPIVOT}),
s AS (
  SELECT column_name, COUNT(value) AS n, MIN(value) AS lo, MAX(value) AS hi,
         CASE WHEN MAX(value) = MIN(value) THEN 1 ELSE CAST(CEIL(LOG2(COUNT(value))) AS INT) + 1 END AS k
  FROM long WHERE value IS NOT NULL GROUP BY ALL),
s2 AS (SELECT *, (hi - lo) / k AS w FROM s),
b AS (
  SELECT l.column_name,
         CASE WHEN s2.w = 0 THEN 0 ELSE LEAST(CAST(FLOOR((l.value - s2.lo) / s2.w) AS INT), s2.k - 1) END AS bin
  FROM long l JOIN s2 USING (column_name) WHERE l.value IS NOT NULL),
c AS (SELECT column_name, bin, COUNT(*) AS cnt FROM b GROUP BY ALL),
grid AS (SELECT column_name, lo, w, UNNEST(RANGE(0, k)) AS bin FROM s2)
SELECT g.column_name, g.bin::INT AS bin, g.lo + g.bin * g.w AS lower, g.lo + g.bin * g.w + g.w AS upper,
       COALESCE(c.cnt, 0)::BIGINT AS count
FROM grid g LEFT JOIN c USING (column_name, bin)
"""

_NUM_LABELLED = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, y, CAST({c} AS DOUBLE) AS value FROM lab" for c in [*NUMERIC_COLUMNS, "y"])

BOX_STATS_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
lab AS (SELECT *, CASE retention_status WHEN 'Left' THEN 1 WHEN 'Stayed' THEN 0 END AS y FROM ft),
long AS (SELECT * FROM ({_NUM_LABELLED}) WHERE y IS NOT NULL AND value IS NOT NULL),
q AS (
  SELECT column_name, y, COUNT(*) AS n, QUANTILE_CONT(value, 0.25) AS q1, QUANTILE_CONT(value, 0.5) AS median,
         QUANTILE_CONT(value, 0.75) AS q3
  FROM long GROUP BY ALL),
qb AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT qb.column_name, qb.y::INT AS y, qb.n::BIGINT AS n, qb.q1, qb.median, qb.q3,
       MIN(CASE WHEN l.value >= qb.lo AND l.value <= qb.hi THEN l.value END) AS low_whisker,
       MAX(CASE WHEN l.value >= qb.lo AND l.value <= qb.hi THEN l.value END) AS high_whisker,
       COUNT(CASE WHEN l.value < qb.lo OR l.value > qb.hi THEN 1 END)::BIGINT AS n_outliers
FROM qb JOIN long l USING (column_name, y)
GROUP BY qb.column_name, qb.y, qb.n, qb.q1, qb.median, qb.q3
"""

_PAIR_COLS = [(x, y) for i, x in enumerate(NUMERIC_COLUMNS) for y in NUMERIC_COLUMNS[i + 1:]]
_BINS = ", ".join(
    f"CASE WHEN r.{c}_hi = r.{c}_lo THEN 0 "
    f"ELSE LEAST(CAST(FLOOR(10 * (ft.{c} - r.{c}_lo) / (r.{c}_hi - r.{c}_lo)) AS INT), 9) END AS {c}"
    for c in NUMERIC_COLUMNS)
_RANGES = ", ".join(f"MIN({c}) AS {c}_lo, MAX({c}) AS {c}_hi" for c in NUMERIC_COLUMNS)
_PAIR_UNION = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y_column, {x} AS x_bin, {y} AS y_bin, y FROM b "
    f"WHERE {x} IS NOT NULL AND {y} IS NOT NULL" for x, y in _PAIR_COLS)

PAIR_DENSITY_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
r AS (SELECT {_RANGES} FROM ft),
b AS (
  SELECT {_BINS}, CASE ft.retention_status WHEN 'Left' THEN 1 WHEN 'Stayed' THEN 0 END AS y
  FROM ft, r),
p AS ({_PAIR_UNION})
SELECT x, y_column, x_bin::INT AS x_bin, y_bin::INT AS y_bin, y::INT AS y, COUNT(*)::BIGINT AS n
FROM p WHERE y IS NOT NULL GROUP BY ALL
"""

DENSITY_CURVES_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
d AS (
  SELECT venture_satisfaction, CASE retention_status WHEN 'Left' THEN 1 WHEN 'Stayed' THEN 0 END AS y,
         monthly_revenue_generated AS v
  FROM ft WHERE monthly_revenue_generated IS NOT NULL AND venture_satisfaction IS NOT NULL),
s AS (
  SELECT venture_satisfaction, y, COUNT(*) AS n, STDDEV_SAMP(v) AS sd, MIN(v) AS lo, MAX(v) AS hi
  FROM d WHERE y IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 2 AND STDDEV_SAMP(v) > 0),
h AS (SELECT *, sd * POWER(n, -0.2) AS h FROM s),
g AS (SELECT venture_satisfaction, y, n, h, j, lo - 3 * h + j * ((hi - lo + 6 * h) / 199) AS x
      FROM h, (SELECT UNNEST(RANGE(0, 200)) AS j))
SELECT g.venture_satisfaction, g.y::INT AS y, g.j::INT AS j, g.x,
       SUM(EXP(-0.5 * POWER((g.x - d.v) / g.h, 2)) / SQRT(2 * PI())) / (g.n * g.h) AS density
FROM g JOIN d ON d.venture_satisfaction = g.venture_satisfaction AND d.y = g.y
GROUP BY g.venture_satisfaction, g.y, g.j, g.x, g.n, g.h
"""

APPROX_CARDINALITY_SQL = f"""
WITH {CLEAN_TRAIN_CTE}
{" UNION ALL ".join(f"SELECT '{f.name}' AS column_name, COUNT(DISTINCT {f.name})::BIGINT AS n_distinct_approx FROM ft"
                    for f in FOUNDER_TRAIN_SCHEMA.fields)}
"""
