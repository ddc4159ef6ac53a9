"""Helpers of the tests: small tables, and comparison of a job's rows with those of a SQL statement."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from intakeops.schemas import TABLE_SCHEMAS

ORACLE_TABLES = list(TABLE_SCHEMAS)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ORACLE_TABLES:
        path = os.path.join(source, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (0, "")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    return (1, str(v) if not isinstance(v, (int, float, bool)) else v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(source)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(df, source: str, sql: str, ordered: bool = False):
    """The job's rows equal the SQL's rows, as multisets (or in order)."""
    cols, expected = rows_of_sql(source, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    if not ordered:
        got, expected = sorted(got), sorted(expected)
    assert len(got) == len(expected), (len(got), len(expected))
    assert got == expected


def frame(spark, table: str, rows: list[tuple]):
    """A DataFrame of ``rows`` with the declared schema of ``table``."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table])


def write_source(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write small tables as a source folder of Parquet datasets; return the folder."""
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
