"""Reference SQL (DuckDB dialect) for the vote jobs, over views named after the tables."""

from __future__ import annotations

# Per model and founder: the latest voting row's vote ('Left' wins a tie on written_at) and all rows.
VOTES_CTE = """
code AS (SELECT model, founder_id, written_at,
                CASE retention_status WHEN 'Left' THEN 1 WHEN 'Stayed' THEN 0 END AS v FROM model_predictions),
votes AS (
  SELECT model, founder_id, COUNT(*) AS rows,
         ARG_MAX(v, (written_at, v)) FILTER (WHERE v IS NOT NULL) AS vote
  FROM code GROUP BY ALL)"""

MAJORITY_VOTE_SQL = f"""
WITH {VOTES_CTE}
SELECT founder_id, COUNT(vote)::INT AS n_votes, SUM(vote)::INT AS n_left,
       CASE WHEN SUM(vote) > COUNT(vote) - SUM(vote) THEN 'Left' ELSE 'Stayed' END AS retention_status
FROM votes WHERE vote IS NOT NULL GROUP BY founder_id
"""

ALIGN_MODEL_PREDICTIONS_SQL = f"""
WITH {VOTES_CTE}
SELECT founder_id,
       MAX(CASE WHEN model = 'gradient_boosting' THEN vote END)::INT AS gradient_boosting,
       MAX(CASE WHEN model = 'random_forest' THEN vote END)::INT AS random_forest,
       MAX(CASE WHEN model = 'svm' THEN vote END)::INT AS svm,
       MAX(CASE WHEN model = 'neural_network' THEN vote END)::INT AS neural_network,
       COUNT(CASE WHEN model = 'gradient_boosting' THEN vote END) > 0
         AND COUNT(CASE WHEN model = 'random_forest' THEN vote END) > 0
         AND COUNT(CASE WHEN model = 'svm' THEN vote END) > 0
         AND COUNT(CASE WHEN model = 'neural_network' THEN vote END) > 0 AS complete,
       MAX(rows) > 1 AS repeated
FROM votes GROUP BY founder_id
"""

ATTACH_PREDICTION_IDS_SQL = f"""
WITH {VOTES_CTE}
SELECT t.founder_id, CASE v.vote WHEN 1 THEN 'Left' WHEN 0 THEN 'Stayed' END AS retention_status
FROM submission_template t
LEFT JOIN votes v ON v.founder_id = t.founder_id AND v.model = 'gradient_boosting' AND v.vote IS NOT NULL
"""

PREDICTION_VOTE_JOB_SQL = f"""
WITH m AS ({MAJORITY_VOTE_SQL})
SELECT t.founder_id, COALESCE(m.retention_status, t.retention_status) AS retention_status
FROM submission_template t LEFT JOIN m USING (founder_id)
"""

LABEL_FILE_CHECK_SQL = """
WITH named AS (
  SELECT model, founder_id, count(*) AS lines, count(*) FILTER (retention_status = 'Left') AS l, count(*) FILTER (retention_status = 'Stayed') AS s
  FROM model_predictions GROUP BY ALL),
counts AS (
  SELECT model, CAST(sum(lines) AS BIGINT) AS n_lines, (SELECT count(*) FROM submission_template) - count(t.founder_id) AS n_missing,
    count(*) - count(t.founder_id) AS n_unknown, count(*) FILTER (lines > 1) AS n_repeated, count(*) FILTER (l > 0 AND s > 0) AS n_conflicting,
    CAST(sum(lines - l - s) AS BIGINT) AS n_malformed
  FROM named LEFT JOIN submission_template t USING (founder_id) GROUP BY model)
SELECT *, n_missing + n_unknown + n_repeated + n_conflicting + n_malformed = 0 AS accepted FROM counts
"""
