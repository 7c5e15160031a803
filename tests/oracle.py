"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "users", "products", "inventory_batches", "purchase_orders", "purchase_order_items",
    "suppliers", "alerts", "account_docs", "account_feed", "product_feed", "batch_feed",
    "order_requests",
)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of a data folder as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal as multisets (or lists when ordered), else a report."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duckdb(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    if ordered:
        if s_rows != d_rows:
            first = next(i for i, (a, b) in enumerate(zip(s_rows, d_rows)) if a != b) if len(s_rows) == len(d_rows) else None
            return f"order or rows differ (spark {len(s_rows)}, duckdb {len(d_rows)}, first diff {first})"
        return None
    a, b = collections.Counter(s_rows), collections.Counter(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; only spark {only_s}; only duckdb {only_d}"
