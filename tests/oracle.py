"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("movies", "ratings", "rating_feed", "catalog_csv")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    stamps = [c for c, t in zip(cols, rel.types) if str(t).startswith("TIMESTAMP")]
    days = [c for c, t in zip(cols, rel.types) if str(t) == "DATE"]
    if stamps or days:
        # instants far from today (epochs given in milliseconds) do not fit Python datetimes
        repl = ", ".join(
            [f'epoch_us("{c}") AS "{c}"' for c in stamps]
            + [f'CAST("{c}" - DATE \'1970-01-01\' AS BIGINT) AS "{c}"' for c in days]
        )
        rel = con.sql(f"SELECT * REPLACE ({repl}) FROM ({sql})")
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    from pyspark.sql import functions as F

    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}

    def plain(c):
        if kinds[c].startswith("timestamp"):
            return F.unix_micros(c).alias(c)
        if kinds[c] == "date":
            return F.unix_date(c).cast("long").alias(c)
        return F.col(c)

    out = df.select(*[plain(c) for c in df.columns])
    return df.columns, [tuple(r) for r in out.collect()]


def normalized(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(df, tables_dir: str, sql: str, ordered: bool = False) -> str | None:
    """None when the Spark DataFrame and the SQL give the same columns and rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in s_rows]
        b = [tuple(_norm(v) for v in r) for r in d_rows]
    else:
        a, b = normalized(s_rows), normalized(d_rows)
    if a == b:
        return None
    in_a, in_b = set(a), set(b)
    extra = [r for r in a if r not in in_b][:5]
    missing = [r for r in b if r not in in_a][:5]
    return f"{len(a)} vs {len(b)} rows; only spark: {extra}; only sql: {missing}"
