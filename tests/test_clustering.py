"""Merged loads hold the same rows, and a filter finds its rows in few of their files."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from asterion.config import prepare_session
from asterion.plans import upkeep
from asterion.schemas import LEDGER_COLUMNS
from asterion.sources import clustering
from asterion.sources.tables import append_table, finished_loads
from tests.helpers import rows


def files_with(folder, column, low, high):
    """How many files may hold a value from ``low`` to ``high``, by their statistics; and how many there are."""
    found = 0
    files = glob.glob(f"{folder}/build=*/*.parquet")
    for file in files:
        meta = pq.ParquetFile(file)
        at = meta.schema_arrow.names.index(column)
        groups = [meta.metadata.row_group(i).column(at).statistics for i in range(meta.metadata.num_row_groups)]
        found += any(s.min <= high and s.max >= low for s in groups)
    return found, len(files)


def test_filters_read_few_files(spark, scratch):
    prepare_session(spark)  # times have statistics only then
    table = f"{scratch}/stars"
    stars = spark.range(20_000).select(
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(300 * 86400))).alias("starred_at"),
        F.format_string("developer%05d", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3000))).alias("login"),
    )
    for load in range(4):
        append_table(stars.where(F.col("login").endswith(str(load)) | (F.lit(load == 0) & F.col("login").rlike("[4-9]$"))), table, load)
    assert clustering.cluster_loads(spark, table, "starred_at", "login", rows_per_file=320) == ["0", "1", "2", "3"]
    assert rows(clustering.scan_clustered(spark, table)) == rows(stars)
    folder = f"{table}_clustered"
    day = stars.select(F.min("starred_at")).first()[0].astimezone()
    by_day, total = files_with(folder, "starred_at", day, day)
    by_login, _ = files_with(folder, "login", "developer01500", "developer01500")
    assert total >= 60 and by_day <= total / 4 and by_login <= total / 4


def test_loads_after_and_during_a_merge_count_once(spark, scratch):
    table = f"{scratch}/stars"
    star = lambda n: spark.createDataFrame([(n, "ann"), (n, "ann"), (n, None)], "starred_at long, login string")
    append_table(star(1), table, "a")
    assert clustering.cluster_loads(spark, table, "starred_at", "login") == ["a"]
    append_table(star(2), table, "b")
    both = rows(star(1).union(star(2)))
    assert rows(clustering.scan_clustered(spark, table)) == both
    # A merge that was cut short has noted its loads but has no finished build.
    spark.createDataFrame([("a",), ("b",)], "load_id string").write.parquet(f"{table}_clustered_loads/build=9")
    assert rows(clustering.scan_clustered(spark, table)) == both
    assert clustering.cluster_loads(spark, table, "starred_at", "login") == ["b"]
    assert clustering.cluster_loads(spark, table, "starred_at", "login") == []
    assert rows(clustering.scan_clustered(spark, table)) == both


def test_compacted_ledger_keeps_every_row(spark, small_dir, scratch):
    ledger = spark.read.parquet(f"{small_dir}/star_ledger.parquet").select(*LEDGER_COLUMNS)
    got = upkeep.compact_star_ledger(spark, small_dir, scratch)
    assert got.columns == ledger.columns and rows(got) == rows(ledger)
    assert len(finished_loads(spark, f"{scratch}/star_ledger")) == ledger.select(F.date_trunc("month", "starred_at")).distinct().count()
    assert rows(upkeep.compact_star_ledger(spark, small_dir, scratch)) == rows(ledger)
