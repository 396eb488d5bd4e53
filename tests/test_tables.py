"""Tests for table reads, in-place updates and Kafka topic addressing."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tailback import schemas
from tailback.errors import ConcurrentWrite, IncompatibleTableType
from tailback.models.versions import VersionedDirectory
from tailback.operators.series import get_road_series
from tailback.sources import topic
from tailback.sources.changes import ChangelogTable
from tailback.sources.files import Folder
from tailback.sources.frames import create_small_df
from tailback.sources.parquet import ParquetTable, daily_partitioning
from tailback.sources.tables import read_gold
from tests import rows
from tests.stopping import BATCH, FILE, REPLACED, Stopped, stop_after_move

SCHEMA = "name string, time timestamp_ntz, value int"
MONDAY = datetime(2026, 3, 2)
TUESDAY = datetime(2026, 3, 3)


@pytest.fixture
def open_table(spark, tmp_path):
    return partial(
        ParquetTable, spark, tmp_path, SCHEMA, daily_partitioning("day", "time")
    )


@pytest.fixture
def frame(spark):
    return lambda *records: create_small_df(spark, records, SCHEMA)


def _collect_sorted_values(df) -> list[int]:
    return sorted(row.value for row in df.collect())


def test_unwritten_table_is_empty(open_table):
    assert open_table().read().collect() == []


def test_replace_partition_preserves_other_partitions_and_newer_files(
    spark, open_table, frame, tmp_path
):
    table = open_table()
    table.overwrite(frame(("a", MONDAY, 1), ("a", TUESDAY, 2), ("a", None, 3)))
    monday_snapshot, tuesday_snapshot = (
        table.snapshot([str(day.date())]) for day in (MONDAY, TUESDAY)
    )
    table.append(frame(("a", TUESDAY, 4)))
    table.replace(
        tuesday_snapshot, tuesday_snapshot.rows.withColumn("value", col("value") * 10)
    )
    assert _collect_sorted_values(spark.read.parquet(str(tmp_path))) == [1, 3, 4, 20]
    assert table.snapshot([str(MONDAY.date())]).files == monday_snapshot.files
    (superseded_file,) = tmp_path.glob("_superseded/*/*/*.parquet")
    assert pq.read_table(superseded_file)["value"].to_pylist() == [2]


@pytest.mark.parametrize("moment", [BATCH, FILE])
def test_append_once_is_idempotent_after_interruption(open_table, frame, moment):
    batch_df = frame(("a", MONDAY, 1), ("a", TUESDAY, 2))
    with stop_after_move(moment), pytest.raises(Stopped):
        open_table().append_once(batch_df, "first")
    for _ in range(2):
        open_table().append_once(batch_df, "first")
        assert _collect_sorted_values(open_table().read()) == [1, 2]


def test_changelog_applies_upserts_and_deletes_before_and_after_compaction(
    spark, tmp_path
):
    table = ChangelogTable(
        spark, tmp_path, SCHEMA, ["name", "time"], daily_partitioning("day", "time")
    )
    inserts = [
        ("a", MONDAY, 1, 0, False),
        ("a", TUESDAY, 2, 0, False),
        ("b", TUESDAY, 3, 0, False),
    ]
    for changes in (inserts, [("a", TUESDAY, 4, 1, False), ("b", TUESDAY, 3, 1, True)]):
        table.log.append(create_small_df(spark, changes, table.log.schema))
    with stop_after_move(REPLACED), pytest.raises(Stopped):
        table.compact(since=TUESDAY.date())
    for _ in range(2):
        assert _collect_sorted_values(table.read()) == [1, 4]
        table.compact(since=TUESDAY.date())
    assert _collect_sorted_values(spark.read.parquet(str(tmp_path))) == [1, 4]


def test_failed_write_leaves_table_unchanged(spark, open_table, frame, tmp_path):
    open_table().overwrite(frame(("a", MONDAY, 1)))
    failing_df = frame(("broken", MONDAY, 2)).withColumn(
        "value", raise_error(col("name"))
    )
    with pytest.raises(PySparkException, match="broken"):
        open_table().overwrite(failing_df)
    assert _collect_sorted_values(open_table().read()) == [1]
    open_table().append(frame(("a", MONDAY, 2)))
    assert _collect_sorted_values(open_table().read()) == [1, 2]


def test_write_with_missing_column_is_rejected(open_table, frame):
    with pytest.raises(PySparkException, match="value"):
        open_table().overwrite(frame().drop("value"))


def test_concurrent_write_to_same_version_is_rejected(spark, frame, tmp_path):
    first_writer = VersionedDirectory(spark, tmp_path)
    second_writer = VersionedDirectory(spark, tmp_path)
    first_writer.add(frame(("a", MONDAY, 1)).write.parquet, writer="one")
    with pytest.raises(ConcurrentWrite):
        second_writer.add(frame(("a", MONDAY, 2)).write.parquet, writer="other")
    committed = VersionedDirectory(spark, tmp_path)
    assert (
        committed.about,
        _collect_sorted_values(spark.read.parquet(committed.path())),
    ) == ({"writer": "one"}, [1])


@pytest.mark.parametrize("name", ["", "/", "../other"])
def test_folder_remove_rejects_own_and_sibling_paths(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not an entry"):
        Folder(spark, tmp_path).remove(name)


def test_append_to_streaming_file_sink_dir_is_rejected(open_table, frame, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(IncompatibleTableType):
        open_table().append(frame())


def test_missing_gold_provenance_is_derived_from_file_metadata(spark, tmp_path):
    """Simulate gold written by a plain Spark job: six columns, with INT96 timestamps."""
    files = {
        "old": rows.windows("a", [0.1, 0.2]) + rows.windows("b", [0.3]),
        "new": rows.windows("a", [0.9]),
    }
    for mtime_offset, (name, windows) in enumerate(files.items()):
        table = pa.Table.from_pylist(windows, rows.GOLD_SCHEMA).select(
            schemas.WINDOW_FIELDS
        )
        pq.write_table(table, tmp_path / name, use_deprecated_int96_timestamps=True)
        os.utime(tmp_path / name, (1e9 + mtime_offset, 1e9 + mtime_offset))
    gold = read_gold(spark, tmp_path)
    assert sorted(get_road_series(gold, [schemas.INDEX_COL]).collect()) == [
        ("a", rows.time_at_step(0), 0.9),
        ("a", rows.time_at_step(1), 0.2),
        ("b", rows.time_at_step(0), 0.3),
    ]
    latest_file_df = read_gold(spark, tmp_path, newest_file_only=True)
    # Deliberately corrupt the older file so that the scan fails if it still opens it.
    (tmp_path / "old").write_text("not parquet")
    assert latest_file_df.select(schemas.INDEX_COL).collect() == [(0.9,)]


def test_since_filter_prunes_earlier_partitions(spark, tmp_path):
    for day in (MONDAY, TUESDAY):
        rows.append_parquet_file(
            tmp_path / f"window_date={day.date()}",
            [rows.window("a", day)],
            rows.GOLD_SCHEMA,
        )
    # Deliberately add a corrupt file so that the scan fails unless this partition is pruned.
    (tmp_path / "window_date=2026-03-02" / "broken.parquet").write_text("not parquet")
    recent_df = read_gold(spark, tmp_path, since=date(2026, 3, 3))
    assert [row.window_start for row in recent_df.collect()] == [TUESDAY]


def test_kafka_url_is_parsed_into_connector_options():
    assert topic.kafka_options("/data/raw", "subscribe") is None
    assert topic.kafka_options("kafka://", "topic", topic.PRODUCER_OPTIONS) == {
        "kafka.bootstrap.servers": "localhost:9092",
        "topic": "traffic.raw",
        "kafka.acks": "all",
        "kafka.retries": "3",
    }
    url = "kafka://one:1,two:2/speeds?startingOffsets=earliest"
    assert topic.kafka_options(url, "subscribe", topic.STREAM_OPTIONS) == {
        "kafka.bootstrap.servers": "one:1,two:2",
        "subscribe": "speeds",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_kafka_records_keep_distinct_offsets_across_partitions(spark):
    sent_at = datetime(2026, 3, 2, 1, tzinfo=timezone(timedelta(hours=1)))
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = create_small_df(
        spark, [(b"k", b"v", partition, 7, sent_at) for partition in (0, 1)], schema
    )
    first, second = topic.from_kafka_records(kafka_df).collect()
    assert first.msg_offset != second.msg_offset
    assert first[1:] == second[1:] == (b"k", b"v", MONDAY)
