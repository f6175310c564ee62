"""Bounded star histories from stored daily sums, against a full read of the ledger."""

import datetime as dt
import os
import random

import duckdb
import pytest

from asterion.operators import timeseries as TS
from asterion.plans import history

DAY = dt.datetime(2024, 1, 30)
#: Bounds on, just before and just after midnight, inside one day, and none.
BOUNDS = [
    (None, None),
    (DAY, None),
    (None, DAY + dt.timedelta(days=3)),
    (DAY + dt.timedelta(microseconds=1), DAY + dt.timedelta(days=4, microseconds=-1)),
    (DAY + dt.timedelta(hours=5), DAY + dt.timedelta(hours=18)),
    (DAY + dt.timedelta(hours=5), DAY + dt.timedelta(days=40, hours=7)),
    (DAY + dt.timedelta(days=5), DAY),
]


@pytest.fixture(scope="module")
def ledger(spark):
    draw = random.Random(5)
    times = [DAY + dt.timedelta(minutes=draw.randrange(60 * 24 * 45)) for _ in range(300)]
    times += [DAY, DAY + dt.timedelta(days=3), DAY + dt.timedelta(days=4, microseconds=-1), DAY + dt.timedelta(days=4)]
    return spark.createDataFrame([(t, draw.choice([1, -1])) for t in times], "starred_at timestamp, stars_added long").coalesce(1).cache()


@pytest.mark.parametrize("start, end", BOUNDS)
def test_equals_a_full_read(ledger, start, end):
    days = TS.daily_stars(ledger)
    for interval in ("day", "month"):
        expected = TS.stars_over_time(ledger, start, end, interval).collect()
        assert TS.stars_over_time_from_days(days, ledger, start, end, interval).orderBy("period").collect() == expected


def test_reads_only_cut_days_of_the_ledger(ledger):
    """With an empty store of daily sums, only the days that a bound cuts are left."""
    start, end = BOUNDS[5]
    none = TS.daily_stars(ledger).limit(0)
    found = TS.stars_over_time_from_days(none, ledger, start, end).where("stars_in_period <> 0").collect()
    assert {r.period for r in found} <= {DAY, DAY + dt.timedelta(days=40)}


def test_job_matches_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW star_ledger AS SELECT * FROM '{os.path.join(small_dir, 'star_ledger.parquet')}'")
    expected = con.execute(history.MONTHLY_STARS_FROM_DAYS_SQL).fetchall()
    found = [tuple(r) for r in history.monthly_stars_from_days(spark, small_dir).collect()]
    assert found and found == [(dt.datetime(p.year, p.month, p.day), n, c) for p, n, c in expected]
