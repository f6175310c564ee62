"""Record functions get plain values, unchanged by the way to Python and back."""

import datetime as dt
from decimal import Decimal

from asterion.operators.records import map_records
from asterion.sources.tables import stream_files

KIND = "id long, n int, at timestamp, day date, share double, price decimal(20,3), tags array<string>, more struct<a:long,b:array<long>>, counts map<string,long>"
ROWS = [
    (2**60 + 1, None, dt.datetime(2024, 2, 29, 12, 30, 1, 5), dt.date(2024, 2, 29), 0.1, Decimal("1.250"), ["a", None], (2**61 + 3, [1, None]), {"x": 2**60 + 7}),
    (None, 3, None, None, None, None, None, None, None),
]


def test_values_arrive_unchanged(spark, scratch):
    df = spark.createDataFrame(ROWS, KIND).coalesce(1)
    same = map_records(df, lambda rec: rec, df.schema)
    assert sorted(map(str, same.collect())) == sorted(map(str, df.collect()))
    df.write.parquet(f"{scratch}/in")
    stream = map_records(stream_files(spark, f"{scratch}/in", df.schema), lambda rec: [rec, rec], df.schema)
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start(f"{scratch}/out")
    query.awaitTermination()
    assert sorted(map(str, spark.read.schema(df.schema).parquet(f"{scratch}/out").collect())) == sorted(map(str, df.union(df).collect()))


def test_function_sees_plain_values(spark):
    df = spark.createDataFrame(ROWS, KIND)
    kind = lambda rec: {"id": rec["id"], "seen": " ".join(type(v).__name__ for v in rec.values()), "ignored": 1}
    seen = {r["id"]: r["seen"] for r in map_records(df, kind, "id long, seen string, missing int").collect()}
    assert seen == {2**60 + 1: "int NoneType datetime date float Decimal list dict dict", None: "NoneType int" + " NoneType" * 7}
    assert map_records(df, lambda rec: None, "id long").count() == 0
