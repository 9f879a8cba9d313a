"""SQL statements of job results, in DuckDB's dialect, and a comparer.

Each ``*_sql`` module beside a plans module states, over the stored tables
registered as views under their own names, what the job of each name
returns. :func:`compare_with_sql` runs both and reports the differences.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame

from pricelens.sources.tables import TABLE_NAMES, table_path


def run_sql(sql: str, root: str):
    """Run a statement in DuckDB over the tables under ``root``; returns (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def compare_with_sql(df: DataFrame, sql: str, root: str, digits: int = 6) -> list[str]:
    """Differences between a job's rows and its stated SQL result (empty when equal).

    Rows are compared as multisets, floats rounded to ``digits`` decimals,
    columns matched by name.
    """
    cols, rows = run_sql(sql, root)
    problems = []
    if sorted(cols) != sorted(df.columns):
        problems.append(f"columns differ: spark={df.columns} sql={cols}")
        return problems
    order = [cols.index(c) for c in df.columns]
    expected = Counter(tuple(_norm(r[i], digits) for i in order) for r in rows)
    actual = Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())
    missing = expected - actual
    extra = actual - expected
    if missing or extra:
        problems.append(f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
                        f"e.g. missing={list(missing)[:3]} extra={list(extra)[:3]}")
    return problems
