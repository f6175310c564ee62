"""Write intermediate tables once to the shared folder and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asterion.config import new_workspace

#: Drops the shuffle files of a query once it has ended.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Lets Spark drop rows that meet no row of a filtered table before a join shuffles them.
#: The filter takes 4 MB whatever the table's size. Beyond some millions of keys it lets more
#: rows pass than it need, which costs work but changes no result.
FILTER_BEFORE_JOIN = {
    f"spark.sql.optimizer.runtime.bloomFilter.{key}": value
    for key, value in {
        "enabled": "true",
        "applicationSideScanSizeThreshold": "0",
        "creationSideThreshold": "1PB",
        "expectedNumItems": "4000000",
        "numBits": str(1 << 25),
    }.items()
}


def stored(df: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back.

    The files survive lost executors, and a join of two stored tables can be split by
    adaptive execution where one key holds many rows. The shuffle files behind the table
    are of no more use once it is written, so Spark is asked to drop them then. ``settings``
    hold for this write only.
    """
    spark = df.sparkSession
    path = new_workspace(spark, f"llm/{name}")
    settings = {CLEANUP_CONF: "true", **(settings or {})}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
