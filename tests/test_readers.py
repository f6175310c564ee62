"""File readers for raw JSON feeds, and the record-function operator on a stream.

All events and records below are made up for the test.
"""

import json
import os

from asterion.operators.records import map_records
from asterion.sources.ledger_batches import read_ledger_batches
from asterion.sources.webhooks import read_star_events


def test_read_star_events_keeps_the_nested_schema(spark, scratch):
    events = [
        {"action": "created", "starred_at": "2024-01-01T10:00:00Z",
         "repository": {"id": 1, "full_name": "o/r", "owner": {"login": "o"}, "topics": ["a"],
                        "license": {"key": "mit"}},
         "organization": {"login": "o", "id": 5},
         "sender": {"login": "ann", "repos_url": "u"}},
        {"action": "deleted", "starred_at": None,
         "repository": {"id": 1, "full_name": "o/r"}, "sender": {"login": "bo"}},
    ]
    path = os.path.join(scratch, "events")
    os.makedirs(path)
    with open(os.path.join(path, "part.json"), "w") as f:
        f.write("\n".join(json.dumps(e) for e in events))
    df = read_star_events(spark, path)
    rows = sorted(df.select("action", "sender.login", "organization.login", "repository.topics").collect())
    assert rows == [("created", "ann", "o", ["a"]), ("deleted", "bo", None, None)]
    assert len(df.schema["repository"].dataType.fields) == 79


def test_read_ledger_batches_gives_one_row_per_record(spark, scratch):
    path = os.path.join(scratch, "batches")
    os.makedirs(path)
    for i, n in enumerate((3, 2)):
        recs = [{"starred_at": "2024-01-01T00:00:00Z", "login": f"u{i}{j}", "avatar_url": "a",
                 "repos_url": "r", "stars_added": 1} for j in range(n)]
        with open(os.path.join(path, f"b{i}.json"), "w") as f:
            json.dump(recs, f)
    df = read_ledger_batches(spark, path)
    assert df.count() == 5
    assert df.where("stars_added = 1").count() == 5


def test_map_records_on_a_stream(spark, small_dir, scratch):
    webhooks = spark.read.parquet(f"{small_dir}/star_webhooks.parquet").select("delivery_id", "event_name")
    webhooks.write.parquet(os.path.join(scratch, "in"))

    def keep_stars(rec):
        return {"delivery_id": rec["delivery_id"]} if rec["event_name"] == "star" else None

    stream = spark.readStream.schema(webhooks.schema).parquet(os.path.join(scratch, "in"))
    mapped = map_records(stream, keep_stars, "delivery_id string")
    seen = []
    query = (mapped.writeStream.foreachBatch(lambda df, _: seen.extend(df.collect()))
             .option("checkpointLocation", os.path.join(scratch, "ck"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert len(seen) == webhooks.where("event_name = 'star'").count()


def test_views_are_rebuilt_without_deleting_and_dropped_from_the_catalog(spark, scratch):
    from asterion.sources.tables import drop_view, materialize_view, read_view

    path = os.path.join(scratch, "view")
    first = spark.createDataFrame([(1,), (2,)], "n long")
    second = spark.createDataFrame([(3,)], "n long")
    materialize_view(first, path, order_by=["n"], name="test_view")
    materialize_view(second, path, order_by=["n"], name="test_view")
    assert [r.n for r in read_view(spark, path).collect()] == [3]
    assert [r.n for r in spark.table("test_view").collect()] == [3]
    drop_view(spark, "test_view")
    assert not spark.catalog.tableExists("test_view")
    builds = [d for d in os.listdir(path) if d.startswith("build=")]
    assert len(builds) == 2  # the earlier build is left in place


def test_appended_loads_are_read_back_exactly(spark, scratch):
    from asterion.sources.tables import append_table, scan_table

    path = os.path.join(scratch, "base")
    append_table(spark.createDataFrame([(1,), (2,)], "n long"), path, "a")
    append_table(spark.createDataFrame([(3,)], "n long"), path, "b")
    assert sorted(r.n for r in scan_table(spark, path).collect()) == [1, 2, 3]
    assert [r.n for r in scan_table(spark, path, loads=["b"]).collect()] == [3]
