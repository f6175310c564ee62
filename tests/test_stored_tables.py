"""Tables stored as folders of files, unfinished attempts, strict JSON and shared ledgers. All payloads are made up."""

import json

import pytest
from pyspark.sql import functions as F

from asterion.plans import history, ingest, streams
from asterion.sources import ledger_batches, tables, webhooks
from asterion.streaming.sinks import read_batches, write_batch
from helpers import rows

TABLES = ["star_ledger", "star_webhooks", "ledger_batches"]


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir, tmp_path_factory):
    """The small tables, each as a folder of several files."""
    root = tmp_path_factory.mktemp("folders")
    for name in TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", ["stream_ledger", "stream_ledger_batches", "stream_daily_stars"])
def test_streams_read_tables_stored_as_folders(spark, small_dir, folder_tables, job):
    whole = rows(getattr(streams, job)(spark, small_dir))
    assert whole and rows(getattr(streams, job)(spark, folder_tables)) == whole


def test_a_stream_job_called_again_goes_on_where_it_left_off(spark, small_dir, scratch):
    once = rows(streams.stream_ledger(spark, small_dir, f"{scratch}/stream"))
    assert once and rows(streams.stream_ledger(spark, small_dir, f"{scratch}/stream")) == once


def test_an_unfinished_attempt_is_not_read(spark, scratch):
    path = f"{scratch}/batches"
    assert read_batches(spark, path, "id long").count() == 0
    write_batch(spark.range(100), path, 0)
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        write_batch(spark.range(25), path, 0)  # as if it had been stopped before its end
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert read_batches(spark, path).count() == 100


def test_an_unreadable_file_raises(spark, scratch):
    folder = write_batch(spark.range(10).repartition(1), f"{scratch}/broken", 0)
    with open(f"{folder.removeprefix('file:')}/part-99999.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        read_batches(spark, f"{scratch}/broken").collect()


SENDER = {"login": "ann", "avatar_url": "a", "repos_url": "r"}
EVENT = {"action": "deleted", "repository": {"full_name": "o/n"}, "sender": SENDER}


def test_star_events_need_strings_and_nothing_after_the_object(spark):
    bodies = {
        json.dumps(EVENT): None,
        json.dumps(EVENT) + " junk": "bad_json",
        json.dumps(EVENT) * 2: "bad_json",
        json.dumps([EVENT]): "bad_json",
        json.dumps(EVENT | {"action": 5}): "no_action",
        json.dumps(EVENT | {"sender": SENDER | {"login": 7}}): "no_sender",
        json.dumps(EVENT | {"action": "created", "starred_at": 5}): "bad_starred_at",
    }
    frame = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "delivery_id string, payload string")
    found = webhooks.delivery_fields(frame.withColumns({"event_name": F.lit("star"), "received_at": F.current_timestamp()}))
    assert {r["payload"]: r["reason"] for r in found.collect()} == bodies


def test_ledger_records_need_their_own_json_types(spark):
    good = {"starred_at": "2024-01-02T03:04:05Z", "login": "ann", "avatar_url": "a", "repos_url": "r", "stars_added": 1}
    records = [good, good | {"login": 42}, good | {"avatar_url": {"x": 1}}, json.dumps(good), 5, None, good | {"stars_added": "1"}]
    bodies = [json.dumps(records), json.dumps([good]) + " trailing", json.dumps([good]) + "]", "[]"]
    frame = spark.createDataFrame(list(enumerate(bodies)), "batch_id long, body string")
    found = {(r["batch_id"], r["element"]): r["reason"] for r in ledger_batches.batch_records(frame).collect()}
    reasons = [None, "no_login", "no_avatar_url", "not_object", "not_object", "not_object", "bad_stars_added"]
    assert found == {(0, i + 1): r for i, r in enumerate(reasons)} | {(1, None): "bad_json", (2, None): "bad_json"}


def test_feeds_share_a_ledger_that_later_jobs_extend(spark, small_dir, scratch):
    first = ingest.load_shared_ledger(spark, small_dir, f"{scratch}/shared").collect()
    again = ingest.load_shared_ledger(spark, small_dir, f"{scratch}/shared").collect()
    assert [r["source"] for r in first] == ["stored", "live", "batches", "backfill"]
    assert [r["rows_written"] for r in again] == [r["rows_written"] for r in first]
    assert again[-1]["ledger_rows"] == 2 * first[-1]["ledger_rows"] == 2 * sum(r["rows_written"] for r in first)
    assert tables.scan_table(spark, f"{scratch}/shared/star_ledger").count() == again[-1]["ledger_rows"]


def test_gap_filling_scans_its_input_once(spark, small_dir):
    plan = history.stars_over_time(spark, small_dir)._jdf.queryExecution().toString()
    assert plan.split("== Physical Plan ==")[1].count("FileScan parquet") <= 1
