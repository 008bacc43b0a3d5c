"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["movie_history", "episode_history", "history_pages", "library_views", "staged_views",
          "prior_pairs", "item_settings", "library_items", "ignored_shows"]


def duck_rows(root: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` with timestamps as epoch microseconds (some stored times overflow datetime)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        quoted = '"' + name.replace('"', '""') + '"'
        cols.append(f"epoch_us({quoted})" if str(typ).startswith("TIMESTAMP") else quoted)
    return con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()


def spark_rows(df) -> list[tuple]:
    """Rows of ``df`` with timestamps as epoch microseconds (the session runs in UTC)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, root: str, sql: str) -> None:
    got = normalize(spark_rows(spark_df))
    want = normalize(duck_rows(root, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
