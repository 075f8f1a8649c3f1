"""Compare a Spark DataFrame with rows from DuckDB, as multisets or in order."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["campaign_staging", "campaign_deliveries", "export_files"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of `data_dir` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v), v)
    if isinstance(v, float):
        return ("n", v, None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v), Decimal(v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("o", v)


def _key(row):
    return tuple(("0",) if v is None else (repr(_norm(v)[:2]),) for v in row)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        if na[2] is not None and nb[2] is not None:
            return na[2] == nb[2]
        x, y = na[1], nb[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    return na == nb


def assert_same_rows(df, expected, ordered: bool = False, tol: float = 1e-9, columns=None):
    """Assert the DataFrame holds exactly `expected` rows (tuples), in order if `ordered`."""
    got = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    expected = [tuple(r) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        assert len(g) == len(e), f"row {i}: width {len(g)} != {len(e)}"
        for j, (a, b) in enumerate(zip(g, e)):
            assert _same(a, b, tol), f"row {i} col {j}: {a!r} != {b!r}\n got {g}\n exp {e}"


_SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "date": "DATE",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def assert_same_types(df, con, sql):
    """Assert the DataFrame's column names and types equal those of the DuckDB query."""
    rel = con.sql(sql)
    duck_types = [str(t) for t in rel.types]
    spark_types = [
        f.dataType.simpleString().upper() if f.dataType.simpleString().startswith("decimal")
        else _SPARK_TO_DUCK.get(f.dataType.simpleString(), f.dataType.simpleString())
        for f in df.schema.fields
    ]
    assert list(rel.columns) == df.columns, f"{rel.columns} != {df.columns}"
    assert duck_types == spark_types, f"{duck_types} != {spark_types}"
