"""Run reference SQL in DuckDB over the Parquet tables of a data folder."""

from __future__ import annotations

import datetime
import os

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[tuple], list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                        f"read_parquet('{os.path.join(tables_dir, name)}')")
    rows = con.execute(sql).fetchall()
    return [tuple(_utc(v) for v in r) for r in rows], [d[0] for d in con.description]


def _utc(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value
