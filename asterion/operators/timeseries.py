"""Star history: bucket the ledger, fill empty periods, accumulate.

Bucketing aggregates first (a partial sum per task, then one shuffle of at most
one row per period and task), so the single-partition running sum only ever
sees one row per period: about 36,500 rows per century of days, whatever the
ledger size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asterion.functions.time import as_utc_literal, period_start, validate_interval
from asterion.operators.ledger import filter_date_range

_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 1 WEEK", "month": "INTERVAL 1 MONTH"}


def period_stars(ledger: DataFrame, interval: str = "day", by: list[str] | None = None) -> DataFrame:
    """Net stars per period holding ledger rows: ``period, stars_in_period``.

    ``by`` adds grouping columns (for per-repository histories).
    """
    validate_interval(interval)
    keys = list(by or [])
    return (
        ledger.groupBy(*keys, period_start(F.col("starred_at"), interval).alias("period"))
        .agg(F.sum("stars_added").cast("long").alias("stars_in_period"))
    )


def daily_stars(ledger: DataFrame) -> DataFrame:
    """Net stars per UTC day holding rows: ``date, daily_stars``."""
    return period_stars(ledger, "day").select(
        F.col("period").alias("date"), F.col("stars_in_period").alias("daily_stars")
    )


def running_total(
    buckets: DataFrame,
    time_col: str,
    value_col: str,
    out_col: str = "cumulative",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Cumulative sum of ``value_col`` in ``time_col`` order.

    Buckets must be unique per time (and partition), so ROWS and RANGE frames
    agree. Without ``partition_by`` all buckets meet in one task: only apply this
    to bucketed data, never to raw rows.
    """
    w = Window.orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(time_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    return buckets.withColumn(out_col, F.sum(value_col).over(w).cast("long"))


def fill_gaps(
    buckets: DataFrame,
    time_col: str,
    interval: str = "day",
    partition_by: list[str] | None = None,
    fill: dict | None = None,
) -> DataFrame:
    """Add every missing period between the first and last present one.

    Missing periods get 0 in every other column (or the values in ``fill``). Each bucket
    is followed by the missing ones before its successor, in one pass over the buckets.
    Empty input gives no rows.
    """
    validate_interval(interval)
    keys = list(partition_by or [])
    step = _STEP[interval]
    successor = F.lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col))
    periods = F.expr(f"explode(sequence(`{time_col}`, coalesce(_next - {step}, `{time_col}`), {step}))")
    values = [c for c in buckets.columns if c not in keys and c != time_col]
    filled = buckets.withColumn("_next", successor).select("*", periods.alias("_period"))
    own = F.col("_period") == F.col(time_col)
    fill = {c: 0 for c in values} if fill is None else fill
    return filled.select(
        *keys,
        F.col("_period").alias(time_col),
        *[F.coalesce(F.when(own, F.col(c)), F.lit(fill.get(c)).cast(buckets.schema[c].dataType)).alias(c) for c in values],
    )


def stars_over_time(
    ledger: DataFrame,
    start_date=None,
    end_date=None,
    interval: str = "day",
) -> DataFrame:
    """Net and cumulative stars per period, gaps filled before accumulating.

    Filter (inclusive bounds) -> bucket -> fill -> running sum, so the running
    total starts from zero at the first kept row and carries across empty
    periods. Columns: ``period, stars_in_period, cumulative_stars``.
    """
    validate_interval(interval)
    kept = filter_date_range(ledger, start_date, end_date)
    return accumulate_periods(period_stars(kept, interval), interval)


def accumulate_periods(buckets: DataFrame, interval: str) -> DataFrame:
    """Fill empty periods of ``period, stars_in_period`` with 0 and add ``cumulative_stars``."""
    filled = fill_gaps(buckets, "period", interval)
    return running_total(filled, "period", "stars_in_period", "cumulative_stars").orderBy("period")


def stars_over_time_from_days(
    days: DataFrame,
    ledger: DataFrame,
    start_date=None,
    end_date=None,
    interval: str = "day",
) -> DataFrame:
    """The same as :func:`stars_over_time`, from stored sums of :func:`daily_stars`.

    Days that lie wholly between the bounds are rolled up from ``days``. The ledger is read
    only for the at most two days that a bound cuts, and not at all without bounds. ``days``
    must cover every row of the ledger.
    """
    validate_interval(interval)
    whole, cut = F.lit(True), F.lit(False)
    if start_date is not None:
        first_whole = F.date_trunc("day", as_utc_literal(start_date) + F.expr("INTERVAL 1 DAY - INTERVAL 0.000001 SECOND"))
        whole, cut = whole & (F.col("date") >= first_whole), cut | (F.col("starred_at") < first_whole)
    if end_date is not None:
        after_whole = F.date_trunc("day", as_utc_literal(end_date) + F.expr("INTERVAL 0.000001 SECOND"))
        whole, cut = whole & (F.col("date") < after_whole), cut | (F.col("starred_at") >= after_whole)
    edges = daily_stars(filter_date_range(ledger, start_date, end_date).where(cut))
    sums = days.select("date", "daily_stars").where(whole).union(edges)
    buckets = sums.groupBy(period_start(F.col("date"), interval).alias("period")).agg(F.sum("daily_stars").cast("long").alias("stars_in_period"))
    return accumulate_periods(buckets, interval)


def daily_stars_view(ledger: DataFrame) -> DataFrame:
    """The stored daily table: running sum over days with rows, then gap days added
    with ``daily_stars = 0`` and ``cumulative_stars = 0``.

    Columns: ``date, daily_stars, cumulative_stars``.
    """
    days = running_total(daily_stars(ledger), "date", "daily_stars", "cumulative_stars")
    return fill_gaps(days, "date", "day").orderBy("date")


def finish_daily_sums(partials: DataFrame) -> DataFrame:
    """Turn stored partial daily sums (``date, daily_stars``, any number of rows per
    day) into the daily table: add them up per day, accumulate, then fill gaps."""
    days = partials.groupBy("date").agg(F.sum("daily_stars").cast("long").alias("daily_stars"))
    days = running_total(days, "date", "daily_stars", "cumulative_stars")
    return fill_gaps(days, "date", "day").orderBy("date")
