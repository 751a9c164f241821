"""Order-insensitive comparison of a Spark result with rows from DuckDB or a hand-built model."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_text(x):
    return f"{x:.5f}" if isinstance(x, float) else str(x)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, _sort_text(x)) for x in r))


def assert_same_rows(spark_df, expected_rows, columns=None):
    got_cols = spark_df.columns
    if columns is not None:
        assert got_cols == list(columns), (got_cols, columns)
    got = normalise([tuple(r) for r in spark_df.collect()])
    exp = normalise([tuple(r) for r in expected_rows])
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)


def assert_matches_sql(spark_df, con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    assert spark_df.columns == names, (spark_df.columns, names)
    assert_same_rows(spark_df, rows)
