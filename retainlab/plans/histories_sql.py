"""Reference SQL of the queries in ``histories``."""

from retainlab.plans.feature_tables_sql import READ_FOUNDERS_SQL
from retainlab.sources.founders import FOUNDER_TRAIN_SCHEMA, ID, TIME

_STATE = [c for c in FOUNDER_TRAIN_SCHEMA.names if c not in (ID, TIME)]
_GREATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in _STATE)

FOUNDER_HISTORY_SQL = f"""
WITH cleaned AS ({READ_FOUNDERS_SQL}),
records AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY founder_id, recorded_at ORDER BY {_GREATEST_FIRST}) = 1),
compared AS (
  SELECT *, row_number() OVER w AS place,
    concat_ws(',', {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _STATE)}) AS differing
  FROM records WINDOW w AS (PARTITION BY founder_id ORDER BY recorded_at)),
starts AS (SELECT * FROM compared WHERE place = 1 OR differing <> '')
SELECT founder_id, CAST(row_number() OVER w AS INT) AS version, recorded_at AS valid_from, lead(recorded_at) OVER w AS valid_to,
  CASE WHEN place > 1 THEN differing END AS changed, {", ".join(_STATE)}
FROM starts WINDOW w AS (PARTITION BY founder_id ORDER BY recorded_at)
"""

COLLEAGUE_DEPARTURES_SQL = """
WITH records AS (
  SELECT DISTINCT 1 AS is_train, founder_id, startup_id, recorded_at FROM founder_train
  UNION ALL SELECT DISTINCT 0, founder_id, startup_id, recorded_at FROM founder_test),
labelled AS (
  SELECT startup_id, founder_id AS colleague, recorded_at AS at, max(CASE retention_status WHEN 'Left' THEN 1 ELSE 0 END) AS y
  FROM founder_train WHERE retention_status IN ('Left', 'Stayed') GROUP BY ALL),
latest AS (
  SELECT r.is_train, r.founder_id, r.startup_id, r.recorded_at, l.colleague, arg_max(l.y, l.at) AS y
  FROM records r JOIN labelled l ON l.startup_id = r.startup_id AND l.at < r.recorded_at AND l.colleague <> r.founder_id GROUP BY ALL),
counts AS (SELECT is_train, founder_id, startup_id, recorded_at, count(*) AS n, sum(y) AS n_left FROM latest GROUP BY ALL)
SELECT r.is_train, r.founder_id, r.startup_id, r.recorded_at, coalesce(c.n, 0) AS n_colleagues,
  CAST(coalesce(c.n_left, 0) AS BIGINT) AS n_left, c.n_left / c.n AS left_share
FROM records r LEFT JOIN counts c ON c.is_train = r.is_train AND c.founder_id = r.founder_id AND c.startup_id = r.startup_id AND c.recorded_at = r.recorded_at
"""
