"""Compare a Spark DataFrame with a DuckDB query as multisets of normalised rows (test helper)."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb

TABLES = ["log_records", "user_records", "entity_lines", "consumer_offsets", "events", "customer", "part"]
JSON_COLUMNS = {"value", "source", "action"}


def _norm(v, column):
    if v is None:
        return None
    if column in JSON_COLUMNS and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows(records, columns):
    return Counter(tuple(_norm(v, c) for v, c in zip(r, columns)) for r in records)


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, sf_dir: str, sql: str):
    """Return (spark_count, duck_count, missing_in_spark, extra_in_spark)."""
    cols = df.columns
    got = rows([tuple(r) for r in df.collect()], cols)
    dcols, drows = duck_rows(sf_dir, sql)
    want = rows(drows, cols)
    return sum(got.values()), sum(want.values()), want - got, got - want
