import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["star_webhooks", "ledger_batches", "stargazer_pages", "repo_listings",
          "star_ledger", "stargazer_projects"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck(data_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def ts(text):
    return dt.datetime.fromisoformat(text)
