"""Profiling and distribution reports match their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from retainlab.plans import reports, reports_sql
from tests.oracle import assert_same

CASES = [
    ("label_crosstab", "LABEL_CROSSTAB_SQL"), ("class_rates", "CLASS_RATES_SQL"),
    ("chi_square_tests", "CHI_SQUARE_TESTS_SQL"), ("cramers_v_ranking", "CRAMERS_V_RANKING_SQL"),
    ("data_health_report", "DATA_HEALTH_REPORT_SQL"), ("missing_report", "MISSING_REPORT_SQL"),
    ("duplicate_count", "DUPLICATE_COUNT_SQL"), ("class_balance", "CLASS_BALANCE_SQL"),
    ("numeric_summary", "NUMERIC_SUMMARY_SQL"), ("skew_kurtosis", "SKEW_KURTOSIS_SQL"),
    ("transform_advice", "TRANSFORM_ADVICE_SQL"), ("correlation_matrix", "CORRELATION_MATRIX_SQL"),
    ("top_categories", "TOP_CATEGORIES_SQL"),
    ("select_low_cardinality_columns", "SELECT_LOW_CARDINALITY_COLUMNS_SQL"),
    ("retention_by_startup", "RETENTION_BY_STARTUP_SQL"), ("histograms", "HISTOGRAMS_SQL"),
    ("density_curves", "DENSITY_CURVES_SQL"), ("box_stats", "BOX_STATS_SQL"), ("pair_density", "PAIR_DENSITY_SQL"),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_report_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(reports, name)(spark, sf001), sf001, getattr(reports_sql, sql))


def test_odd_tables_match_sql(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    for name, sql in CASES[:6]:
        assert_same(getattr(reports, name)(spark, odd), odd, getattr(reports_sql, sql))


def test_approx_cardinality_within_error(spark, sf001):
    exact = {r["column_name"]: r["n_distinct"] for r in reports.data_health_report(spark, sf001).collect()}
    for r in reports.approx_cardinality(spark, sf001).collect():
        e = exact[r["column_name"]]
        assert abs(r["n_distinct_approx"] - e) <= max(2, 0.05 * e)


def test_approx_quantiles_rank_error(spark, sf001):
    import duckdb
    q = {r["column_name"]: r for r in reports.approx_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    for col in ("founder_age", "monthly_revenue_generated"):
        vals = sorted(v for (v,) in con.sql(f"select {col} from '{sf001}/founder_train.parquet' "
                                            f"where {col} is not null and not isnan({col}::double)").fetchall())
        n = len(vals)
        for key, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = q[col][key]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v) - 1
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_qq_points_are_sorted_with_normal_positions(spark, sf001):
    from statistics import NormalDist
    pts = sorted(reports.qq_points(spark, sf001).collect(), key=lambda r: r["i"])
    n = len(pts)
    assert [r["i"] for r in pts] == list(range(1, n + 1))
    assert all(a["osr"] <= b["osr"] for a, b in zip(pts, pts[1:]))
    mid = pts[n // 2]
    m = (mid["i"] - 0.3175) / (n + 0.365)
    assert abs(mid["osm"] - NormalDist().inv_cdf(m)) < 1e-9
