"""Compare a Spark result with DuckDB SQL over the same Parquet tables (values rounded to 6 places)."""

from __future__ import annotations

import math

import duckdb

TABLES = ["founder_train", "founder_test", "model_predictions", "submission_template"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if hasattr(v, "isoformat"):
        return (v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v).isoformat()
    return v


def rows(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same(df, folder: str, sql: str) -> None:
    cols, want = duck(folder, sql)
    assert df.columns == cols
    got = rows(tuple(r) for r in df.collect())
    assert got == rows(want)
