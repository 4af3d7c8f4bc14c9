"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["places", "birth_sheets", "wage_returns", "ece_directory", "orders", "customer",
          "lineitem", "supplier", "nation", "region"]


def duck(folder: str | Path):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (columns by position, names checked), else a description."""
    cols, expected = rows_of_sql(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = rows_of_spark(df)
    if got == expected:
        return None
    extra = list((got - expected).elements())[:limit]
    missing = list((expected - got).elements())[:limit]
    return (f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
            f"unexpected {extra}; missing {missing}")


def shuffled_rows(df, column: str) -> int:
    """Run ``df`` and count the rows with a column of this name that its tasks exchanged."""
    df.collect()

    def rows(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return rows(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return rows(plan.plan())
        own = 0
        if kind == "ShuffleExchangeExec" and column in [plan.output().apply(k).name() for k in range(plan.output().size())]:
            own = plan.metrics().apply("shuffleRecordsWritten").value()
        return own + sum(rows(plan.children().apply(k)) for k in range(plan.children().size()))

    return rows(df._jdf.queryExecution().executedPlan())
