"""Star-history jobs over the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asterion.config import new_workspace, prepare_session
from asterion.functions.time import validate_interval
from asterion.operators import ledger as L
from asterion.operators import timeseries as TS
from asterion.sources.tables import materialize_view, read_table


def stars_over_time(
    spark: SparkSession,
    data_dir: str,
    start_date=None,
    end_date=None,
    interval: str = "day",
) -> DataFrame:
    """Net and cumulative stars per day, week or month, empty periods filled.

    The interval is checked before any data is read.
    """
    validate_interval(interval)
    prepare_session(spark)
    ledger = read_table(spark, data_dir, "star_ledger")
    return TS.stars_over_time(ledger, start_date, end_date, interval)


STARS_OVER_TIME_SQL = """
WITH buckets AS (
    SELECT date_trunc('day', starred_at) AS period, SUM(stars_added) AS stars_in_period
    FROM star_ledger GROUP BY 1
), spine AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 DAY)) AS period
    FROM buckets HAVING count(*) > 0
)
SELECT s.period,
       CAST(COALESCE(b.stars_in_period, 0) AS BIGINT) AS stars_in_period,
       CAST(SUM(COALESCE(b.stars_in_period, 0)) OVER (ORDER BY s.period) AS BIGINT) AS cumulative_stars
FROM spine s LEFT JOIN buckets b ON s.period = b.period
ORDER BY s.period
"""


def stars_over_time_weekly_bounded(
    spark: SparkSession, data_dir: str, start_date: str = "2022-03-09 00:00:00", end_date: str = "2024-02-29 00:00:00"
) -> DataFrame:
    """Weekly star history between two times, both inclusive; weeks start on Monday."""
    return stars_over_time(spark, data_dir, start_date=start_date, end_date=end_date, interval="week")


STARS_OVER_TIME_WEEKLY_BOUNDED_SQL = """
WITH buckets AS (
    SELECT date_trunc('week', starred_at) AS period, SUM(stars_added) AS stars_in_period FROM star_ledger
    WHERE starred_at BETWEEN TIMESTAMP '2022-03-09 00:00:00' AND TIMESTAMP '2024-02-29 00:00:00' GROUP BY 1
), spine AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 7 DAY)) AS period FROM buckets HAVING count(*) > 0
)
SELECT s.period, CAST(COALESCE(b.stars_in_period, 0) AS BIGINT) AS stars_in_period,
       CAST(SUM(COALESCE(b.stars_in_period, 0)) OVER (ORDER BY s.period) AS BIGINT) AS cumulative_stars
FROM spine s LEFT JOIN buckets b ON s.period = b.period
"""


def period_stars(spark: SparkSession, data_dir: str, interval: str = "day") -> DataFrame:
    """Net stars per period that holds ledger rows, without filling or accumulating."""
    validate_interval(interval)
    prepare_session(spark)
    return TS.period_stars(read_table(spark, data_dir, "star_ledger"), interval)


PERIOD_STARS_SQL = """
SELECT date_trunc('day', starred_at) AS period, CAST(SUM(stars_added) AS BIGINT) AS stars_in_period
FROM star_ledger GROUP BY 1
"""


def filter_date_range(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Ledger rows within optional inclusive bounds on the star time."""
    prepare_session(spark)
    return L.filter_date_range(read_table(spark, data_dir, "star_ledger"), start_date, end_date)


FILTER_DATE_RANGE_SQL = """
SELECT starred_at, login, avatar_url, repos_url, stars_added FROM star_ledger
"""


def filter_before_cutoff(spark: SparkSession, data_dir: str, before=None) -> DataFrame:
    """Ledger rows strictly earlier than ``before`` (all rows without a cutoff)."""
    prepare_session(spark)
    return L.filter_before_cutoff(read_table(spark, data_dir, "star_ledger"), before)


FILTER_BEFORE_CUTOFF_SQL = FILTER_DATE_RANGE_SQL


def monthly_stars_from_days(
    spark: SparkSession, data_dir: str, start_date: str = "2022-03-09 13:30:00", end_date: str = "2024-02-20 08:15:00"
) -> DataFrame:
    """Monthly star history between two times, both inclusive, rolled up from stored daily sums.

    Any further bounds or intervals can be answered from the same sums without another
    full read of the ledger.
    """
    prepare_session(spark)
    ledger = read_table(spark, data_dir, "star_ledger")
    days = materialize_view(TS.daily_stars(ledger), new_workspace(spark, "daily_sums") + "/daily_sums", order_by=["date"])
    return TS.stars_over_time_from_days(days, ledger, start_date, end_date, "month").orderBy("period")


MONTHLY_STARS_FROM_DAYS_SQL = """
WITH buckets AS (
    SELECT date_trunc('month', starred_at) AS period, SUM(stars_added) AS stars_in_period FROM star_ledger
    WHERE starred_at BETWEEN TIMESTAMP '2022-03-09 13:30:00' AND TIMESTAMP '2024-02-20 08:15:00' GROUP BY 1
), spine AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS period FROM buckets HAVING count(*) > 0
)
SELECT s.period, CAST(COALESCE(b.stars_in_period, 0) AS BIGINT) AS stars_in_period,
       CAST(SUM(COALESCE(b.stars_in_period, 0)) OVER (ORDER BY s.period) AS BIGINT) AS cumulative_stars
FROM spine s LEFT JOIN buckets b ON s.period = b.period
ORDER BY s.period
"""


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net stars with every empty day between the first and last filled with 0."""
    prepare_session(spark)
    buckets = TS.period_stars(read_table(spark, data_dir, "star_ledger"), "day")
    return TS.fill_gaps(buckets, "period", "day")


FILL_GAPS_SQL = """
WITH buckets AS (
    SELECT date_trunc('day', starred_at) AS period, SUM(stars_added) AS stars_in_period
    FROM star_ledger GROUP BY 1
), spine AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 DAY)) AS period
    FROM buckets HAVING count(*) > 0
)
SELECT s.period, CAST(COALESCE(b.stars_in_period, 0) AS BIGINT) AS stars_in_period
FROM spine s LEFT JOIN buckets b ON s.period = b.period
"""


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative net stars over the days that hold ledger rows (no filling)."""
    prepare_session(spark)
    days = TS.period_stars(read_table(spark, data_dir, "star_ledger"), "day").toDF("day", "value")
    return TS.running_total(days, "day", "value", "cumulative")


RUNNING_TOTAL_SQL = """
WITH d AS (
    SELECT date_trunc('day', starred_at) AS day, SUM(stars_added) AS value FROM star_ledger GROUP BY 1
)
SELECT day, CAST(value AS BIGINT) AS value,
       CAST(SUM(value) OVER (ORDER BY day) AS BIGINT) AS cumulative
FROM d
"""


def build_daily_stars_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored daily star table (filled after accumulation) and return it."""
    prepare_session(spark)
    view = TS.daily_stars_view(read_table(spark, data_dir, "star_ledger"))
    path = new_workspace(spark, "daily_stars_view") + "/daily_stars_view"
    return materialize_view(view, path, order_by=["date"], name="daily_stars_view", global_order=True)


BUILD_DAILY_STARS_VIEW_SQL = """
WITH d AS (
    SELECT date_trunc('day', starred_at) AS date, SUM(stars_added) AS daily_stars FROM star_ledger GROUP BY 1
), acc AS (
    SELECT date, daily_stars, SUM(daily_stars) OVER (ORDER BY date) AS cumulative_stars FROM d
), spine AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS date FROM d HAVING count(*) > 0
)
SELECT s.date, CAST(COALESCE(a.daily_stars, 0) AS BIGINT) AS daily_stars,
       CAST(COALESCE(a.cumulative_stars, 0) AS BIGINT) AS cumulative_stars
FROM spine s LEFT JOIN acc a ON s.date = a.date
ORDER BY s.date
"""
