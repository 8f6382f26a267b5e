import math

import duckdb

TABLES = ["archive_rows", "archive_files", "merged_flights", "feed_messages", "airports", "carriers"]


def norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)
