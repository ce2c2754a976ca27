"""Reference SQL (DuckDB dialect) for the cleaning and feature tables, over views named after the tables."""

from __future__ import annotations

from retainlab.functions.scales import RATING_A, RATING_B, STAGE, UNHAPPY_SATISFACTION
from retainlab.functions.tokens import MISSING_TOKENS
from retainlab.plans.reports_sql import CLEAN_TRAIN_CTE, _clean_select
from retainlab.sources.founders import FOUNDER_TEST_SCHEMA, FOUNDER_TRAIN_SCHEMA, NOMINAL_COLUMNS, NUMERIC_COLUMNS

_ALL = ", ".join(f.name for f in FOUNDER_TRAIN_SCHEMA.fields)
CLEAN_TEST_CTE = f"fs AS (SELECT\n  {_clean_select(FOUNDER_TEST_SCHEMA)}\nFROM founder_test)"
_BOTH_CTE = f"""{CLEAN_TRAIN_CTE}, {CLEAN_TEST_CTE},
both_t AS (SELECT 1 AS is_train, * FROM ft UNION ALL BY NAME SELECT 0 AS is_train, * FROM fs)"""


def _case(col: str, mapping: dict, default: str = "NULL") -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in mapping.items())
    return f"CASE {col} {whens} ELSE {default} END"


READ_FOUNDERS_SQL = f"WITH {CLEAN_TRAIN_CTE} SELECT * FROM ft"

FILTER_VALID_FOUNDERS_SQL = """
SELECT * FROM founder_train WHERE founder_age >= 18 AND founder_age - years_with_startup >= 16
"""

DEDUPE_FOUNDERS_SQL = f"SELECT {_ALL} FROM founder_train GROUP BY ALL"

IMPUTE_MEDIANS_SQL = """
WITH m AS (
  SELECT QUANTILE_CONT(years_since_founding, 0.5) FILTER (WHERE NOT isnan(years_since_founding)) AS y,
         QUANTILE_CONT(monthly_revenue_generated, 0.5) FILTER (WHERE NOT isnan(monthly_revenue_generated)) AS r,
         QUANTILE_CONT(num_dependents, 0.5) FILTER (WHERE NOT isnan(num_dependents)) AS d
  FROM founder_train)
SELECT founder_id,
       CASE WHEN years_since_founding IS NULL OR isnan(years_since_founding) THEN m.y ELSE years_since_founding END
         AS years_since_founding,
       CASE WHEN monthly_revenue_generated IS NULL OR isnan(monthly_revenue_generated) THEN m.r
            ELSE monthly_revenue_generated END AS monthly_revenue_generated,
       CASE WHEN num_dependents IS NULL OR isnan(num_dependents) THEN m.d ELSE num_dependents END AS num_dependents
FROM founder_train, m
"""

IMPUTE_MODES_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
t AS (SELECT team_size_category AS v FROM ft WHERE team_size_category IS NOT NULL
      GROUP BY 1 ORDER BY COUNT(*) DESC, v LIMIT 1),
d AS (SELECT num_dependents AS v FROM ft WHERE num_dependents IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, v LIMIT 1)
SELECT founder_id, COALESCE(team_size_category, (SELECT v FROM t)) AS team_size_category,
       COALESCE(num_dependents, (SELECT v FROM d)) AS num_dependents
FROM ft
"""

TAG_TRAIN_TEST_SQL = f"""
SELECT {_ALL}, 1 AS is_train FROM founder_train
UNION ALL
SELECT {_ALL.replace("retention_status", "'Unknown' AS retention_status")}, 0 AS is_train FROM founder_test
"""

LOAD_MODEL_PREDICTIONS_SQL = f"""
SELECT model, founder_id, ({_case("retention_status", {"Left": 1, "Stayed": 0})})::INT AS label, written_at
FROM model_predictions
"""

DERIVED_FEATURES_SQL = f"""
WITH {CLEAN_TRAIN_CTE}
SELECT founder_id, recorded_at, (founder_age - years_since_founding)::DOUBLE AS age_at_founding,
       years_with_startup / (years_since_founding + 0.000001) AS tenure_ratio,
       (CASE WHEN working_overtime = 'Yes' THEN 1.0 ELSE 0.0 END) * ({_case("venture_satisfaction", UNHAPPY_SATISFACTION)})
         AS unhappy_overtime
FROM ft
"""

_RB_NULL = _case("COALESCE(venture_satisfaction, 'Unknown')", RATING_B)
INTERACTION_FEATURES_SQL = f"""
WITH {CLEAN_TRAIN_CTE},
m AS (SELECT QUANTILE_CONT(monthly_revenue_generated, 0.5) AS r, QUANTILE_CONT(years_since_founding, 0.5) AS y FROM ft),
f AS (SELECT ft.*, COALESCE(monthly_revenue_generated, m.r) AS rev, COALESCE(years_since_founding, m.y) AS yrs
      FROM ft, m)
SELECT founder_id, recorded_at, founder_age - years_with_startup AS start_age,
       CASE WHEN rev > -1 AND yrs + 1 <> 0 THEN LN(1 + rev) / (yrs + 1) END AS revenue_efficiency,
       ({_RB_NULL})::DOUBLE AS satisfaction_score,
       CASE WHEN {_RB_NULL} + 1 <> 0 THEN
         ({_case("working_overtime", {"No": 0, "Yes": 1})})::DOUBLE / ({_RB_NULL} + 1) END AS burnout_index
FROM f
"""

_SCORED = {"wlb": "work_life_balance_rating", "sat": "venture_satisfaction",
           "perf": "startup_performance_rating", "rep": "startup_reputation"}
RATING_SCALE_SCORES_SQL = f"""
WITH {CLEAN_TRAIN_CTE}
SELECT founder_id, recorded_at,
  {", ".join(f"({_case(f'COALESCE({c}, ' + chr(39) + 'Unknown' + chr(39) + ')', RATING_A, '0')})::INT AS a_{k}" for k, c in _SCORED.items())},
  {", ".join(f"({_case(f'COALESCE({c}, ' + chr(39) + 'Unknown' + chr(39) + ')', RATING_B, '2')})::INT AS b_{k}" for k, c in _SCORED.items())},
  ({_case("startup_stage", STAGE, "1")})::INT AS stage,
  ({_case("working_overtime", {"No": 0, "Yes": 1})})::INT AS overtime
FROM ft
"""

_ORD = {
    "work_life_balance_rating": ["Poor", "Fair", "Good", "Excellent", "Missing"],
    "venture_satisfaction": ["Low", "Medium", "High", "Very High", "Missing"],
    "startup_performance_rating": ["Below Average", "Low", "Average", "High", "Excellent"],
    "startup_reputation": ["Low", "Moderate", "High", "Excellent"],
    "founder_visibility": ["Low", "Medium", "High", "Very High"],
}
ORDINAL_ENCODE_RATINGS_SQL = f"""
WITH {CLEAN_TRAIN_CTE}
SELECT founder_id, recorded_at,
  {", ".join(f"({_case(f'COALESCE({c}, ' + chr(39) + 'Missing' + chr(39) + ')', {v: i for i, v in enumerate(lv)}, '-1')})::INT AS {c}" for c, lv in _ORD.items())}
FROM ft
"""

_NOM_BOTH = " UNION ALL ".join(
    f"SELECT is_train, founder_id, recorded_at, '{c}' AS column_name, {c} AS v FROM both_t" for c in NOMINAL_COLUMNS)

ONE_HOT_NOMINALS_SQL = f"""
WITH {_BOTH_CTE},
long AS ({_NOM_BOTH}),
lv AS (SELECT DISTINCT column_name, v AS level FROM long WHERE is_train = 1)
SELECT l.is_train::INT AS is_train, l.founder_id, l.recorded_at,
       lv.column_name || '=' || COALESCE(lv.level, 'null') AS feature,
       CASE WHEN l.v IS NOT DISTINCT FROM lv.level THEN 1.0 ELSE 0.0 END AS value
FROM long l JOIN lv USING (column_name)
"""

_DUMMY = ["founder_gender", "founder_role", "education_background", "personal_status", "team_size_category"]
_DUM_BOTH = " UNION ALL ".join(
    f"SELECT is_train, founder_id, recorded_at, '{c}' AS column_name, {c} AS v FROM both_t" for c in _DUMMY)

DUMMY_ENCODE_SQL = f"""
WITH {_BOTH_CTE},
long AS ({_DUM_BOTH}),
lv0 AS (SELECT DISTINCT column_name, v AS level FROM long WHERE v IS NOT NULL),
lv AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY level) AS k FROM lv0) WHERE k > 1)
SELECT l.is_train::INT AS is_train, l.founder_id, l.recorded_at, lv.column_name || '_' || lv.level AS feature,
       CASE WHEN l.v = lv.level THEN 1.0 ELSE 0.0 END AS value
FROM long l JOIN lv USING (column_name)
"""

_NUM_BOTH = " UNION ALL ".join(
    f"SELECT is_train, founder_id, recorded_at, '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM both_t"
    for c in NUMERIC_COLUMNS)

STANDARDIZE_NUMERICS_SQL = f"""
WITH {_BOTH_CTE},
long AS ({_NUM_BOTH}),
s AS (SELECT feature, AVG(x) AS m, CASE WHEN COALESCE(STDDEV_POP(x), 0) = 0 THEN 1 ELSE STDDEV_POP(x) END AS sd
      FROM long WHERE is_train = 1 GROUP BY ALL)
SELECT l.is_train::INT AS is_train, l.founder_id, l.recorded_at, l.feature, (l.x - s.m) / s.sd AS value
FROM long l JOIN s USING (feature)
"""

_DERIVED_COLS = """(founder_age - years_since_founding)::DOUBLE AS age_at_founding,
       years_with_startup / (years_since_founding + 0.000001) AS tenure_ratio,
       (CASE WHEN working_overtime = 'Yes' THEN 1.0 ELSE 0.0 END) * ({}) AS unhappy_overtime""".format(
    _case("venture_satisfaction", UNHAPPY_SATISFACTION))
_TEN = [*NUMERIC_COLUMNS, "age_at_founding", "tenure_ratio", "unhappy_overtime"]
_TEN_LONG = " UNION ALL ".join(
    f"SELECT is_train, founder_id, recorded_at, '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM d" for c in _TEN)
_ORD_LONG = " UNION ALL ".join(
    f"SELECT is_train, founder_id, recorded_at, '{c}' AS feature, "
    f"({_case(f'COALESCE({c}, ' + chr(39) + 'Missing' + chr(39) + ')', {v: i for i, v in enumerate(lv)}, '-1')})::DOUBLE"
    f" AS value FROM both_t" for c, lv in _ORD.items())

STANDARD_FEATURES_SQL = f"""
WITH {_BOTH_CTE},
d AS (SELECT *, {_DERIVED_COLS} FROM both_t),
long AS ({_TEN_LONG}),
med AS (SELECT feature, QUANTILE_CONT(x, 0.5) AS med FROM long WHERE is_train = 1 GROUP BY ALL),
filled AS (SELECT l.*, COALESCE(l.x, med.med) AS fx FROM long l JOIN med USING (feature)),
s AS (SELECT feature, AVG(fx) AS m, CASE WHEN COALESCE(STDDEV_POP(fx), 0) = 0 THEN 1 ELSE STDDEV_POP(fx) END AS sd
      FROM filled WHERE is_train = 1 GROUP BY ALL),
nom AS ({_NOM_BOTH}),
lv AS (SELECT DISTINCT column_name, v AS level FROM nom WHERE is_train = 1)
SELECT f.is_train::INT AS is_train, f.founder_id, f.recorded_at, f.feature, (f.fx - s.m) / s.sd AS value
FROM filled f JOIN s USING (feature)
UNION ALL
SELECT is_train::INT, founder_id, recorded_at, feature, value FROM ({_ORD_LONG})
UNION ALL
SELECT l.is_train::INT, l.founder_id, l.recorded_at, lv.column_name || '=' || COALESCE(lv.level, 'null'),
       CASE WHEN l.v IS NOT DISTINCT FROM lv.level THEN 1.0 ELSE 0.0 END
FROM nom l JOIN lv USING (column_name)
"""
