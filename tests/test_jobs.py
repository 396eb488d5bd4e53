"""Tests for batch job reports and idempotency: reruns must not lose or duplicate rows."""

from __future__ import annotations

import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tailback import schemas
from tailback.errors import UnreadableInput
from tailback.jobs import gold, ingest, lookups
from tailback.operators import messages
from tailback.sources.parquet import read_table
from tailback.sources.tables import Dataset, read_gold, read_readings
from tailback.sources.topic import read_topic
from tests import rows
from tests.comparing import assert_same_rows
from tests.rows import START, time_at_step, read_table_rows
from tests.stopping import FILE, Stopped, stop_after_move

NEXT_DAY = START + timedelta(days=1)


@pytest.fixture
def odd(spark, odd_data) -> Dataset:
    return Dataset(spark, odd_data)


def _read_congestion_indexes(spark, path) -> list[tuple]:
    return sorted(
        read_gold(spark, path)
        .select("road_id", "window_start", schemas.INDEX_COL)
        .collect()
    )


def test_published_polls_decode_to_the_same_fields(spark, odd, tmp_path):
    result = ingest.publish_flow_polls(spark, odd.path("flow_polls"), str(tmp_path))
    decoded_df = messages.decode(read_topic(spark, str(tmp_path)))
    fields = schemas.MESSAGE_FIELDS
    assert_same_rows(decoded_df.select(*fields), result.rows.select(*fields))
    assert result.report["published"] == decoded_df.count()
    assert sum(result.report.values()) == odd.polls().count()


def test_polls_round_half_even_and_silver_rounds_half_up(spark, tmp_path):
    body = json.dumps({"flowSegmentData": {"currentSpeed": 15, "freeFlowSpeed": 16}})
    polls_path = rows.append_parquet_file(
        tmp_path / "polls", [rows.make_poll(body)], rows.POLLS_SCHEMA
    )
    published_df = ingest.publish_flow_polls(
        spark, polls_path, f"{tmp_path}/out", source="mine"
    ).rows
    assert published_df.select("congestion_index", "source").collect() == [
        (0.062, "mine")
    ]
    messages_without_index = [
        rows.make_message(speed_current_kmph=15, speed_freeflow_kmph=16)
    ]
    topic_df = read_topic(
        spark,
        rows.append_parquet_file(
            tmp_path / "topic", messages_without_index, rows.TOPIC_SCHEMA
        ),
    )
    assert messages.to_silver(topic_df).first().congestion_index == 0.063


def test_every_message_is_either_quarantined_or_accepted(spark, odd, tmp_path):
    for _ in range(2):
        result = ingest.quarantine_messages(spark, odd.topic_path, tmp_path)
    accepted_df = ingest.screened_table(spark, tmp_path).read([ingest.ACCEPTED])
    assert_same_rows(result.rows.union(accepted_df).drop("reason"), odd.messages())
    assert all(result.report[reason] for reason in messages.REJECTION_RULES)
    assert sum(result.report.values()) == result.rows.count()


def test_replay_into_silver_is_idempotent(spark, tmp_path):
    local_time = START + timedelta(hours=5, minutes=30)
    existing_readings = [rows.make_reading("a", local_time, index=0.1, source=None)] * 2
    topic_records = [
        rows.make_message("a", source=None),
        rows.make_message("a"),
        rows.make_message("a"),
        rows.record(""),
    ]
    topic_path = rows.append_parquet_file(
        tmp_path / "topic", topic_records, rows.TOPIC_SCHEMA
    )
    silver_path = tmp_path / "silver"
    ingest.import_silver(
        spark,
        rows.append_parquet_file(
            tmp_path / "stored", existing_readings, rows.READINGS_SCHEMA
        ),
        silver_path,
    )
    first_run, second_run = (
        ingest.replay_into_silver(spark, topic_path, silver_path) for _ in range(2)
    )
    outcomes = [row.outcome for row in sorted(first_run.rows.collect())]
    assert outcomes == ["already_stored", "inserted", "repeat", "unusable"]
    assert second_run.report == {"already_stored": 3, "unusable": 1}
    indexes = [
        row.congestion_index for row in read_readings(spark, silver_path).collect()
    ]
    assert sorted(indexes) == [0.1, 0.1, 0.5]


def test_backfill_overwrites_recomputed_windows(spark, tmp_path):
    silver_path = tmp_path / "silver"
    target_path = tmp_path / "gold"
    rows.append_parquet_file(
        silver_path,
        [rows.make_reading("a", START), rows.make_reading("a", NEXT_DAY)],
        rows.READINGS_SCHEMA,
    )
    gold.backfill_gold(spark, silver_path, target_path)
    late_readings = [rows.make_reading("a", ts, index=1.0) for ts in (START, NEXT_DAY)]
    rows.append_parquet_file(silver_path, late_readings, rows.READINGS_SCHEMA)
    gold.backfill_gold(spark, silver_path, target_path, since=NEXT_DAY.date())
    assert _read_congestion_indexes(spark, target_path) == [
        ("a", START, 0.5),
        ("a", NEXT_DAY, 0.75),
    ]
    gold.backfill_gold(spark, silver_path, target_path)
    assert _read_congestion_indexes(spark, target_path) == [
        ("a", START, 0.75),
        ("a", NEXT_DAY, 0.75),
    ]


def test_interrupted_upsert_can_be_retried(spark, tmp_path):
    existing_windows = rows.windows("a", [0.1, 0.2]) + rows.windows(
        "a", [0.3], NEXT_DAY
    )
    readings = [
        rows.make_reading("a", time_at_step(1), index=None),
        rows.make_reading("a", time_at_step(2), index=0.9),
    ]
    silver_path = rows.append_parquet_file(
        tmp_path / "silver", readings, rows.READINGS_SCHEMA
    )
    target_path = tmp_path / "gold"
    gold.import_gold(
        spark,
        rows.append_parquet_file(
            tmp_path / "stored", existing_windows, rows.GOLD_SCHEMA
        ),
        target_path,
    )
    for expected_outcome in ("inserted", "replaced"):
        merged_rows = sorted(
            gold.upsert_gold(spark, silver_path, target_path).rows.collect()
        )
        assert [row.outcome for row in merged_rows] == [
            "kept",
            "replaced",
            expected_outcome,
            "kept",
        ]
        assert [
            index for *_, index in _read_congestion_indexes(spark, target_path)
        ] == [0.1, None, 0.9, 0.3]
        with stop_after_move(FILE), pytest.raises(Stopped):
            gold.upsert_gold(spark, silver_path, target_path)
        assert len(set(_read_congestion_indexes(spark, target_path))) == 4


def test_compaction_writes_one_file_per_day_and_is_idempotent(spark, tmp_path):
    source_path = tmp_path / "gold"
    target_path = tmp_path / "compacted"
    for index in (0.1, 0.2, 0.3):
        for day in (START, NEXT_DAY):
            rows.append_parquet_file(
                source_path,
                [rows.window("a", day, index, file_id=None)],
                rows.GOLD_SCHEMA,
            )
    first_run = gold.compact_gold(spark, source_path, target_path)
    assert first_run.report == {
        "rows_before": 6,
        "files_before": 6,
        "rows_after": 2,
        "files_after": 2,
    }
    compacted = first_run.rows.toArrow()
    with stop_after_move(FILE), pytest.raises(Stopped):
        gold.compact_gold(spark, target_path)
    assert set(_read_congestion_indexes(spark, target_path)) == {
        ("a", START, 0.3),
        ("a", NEXT_DAY, 0.3),
    }
    assert_same_rows(gold.compact_gold(spark, target_path).rows, compacted)
    assert gold.list_superseded(spark, target_path).report == {"folders": 1}


def test_rolled_up_gold_supports_lookups(spark, tmp_path):
    source_path = rows.append_parquet_file(
        tmp_path / "gold", rows.windows("a", [0.0] * 10 + [1.0, 0.5]), rows.GOLD_SCHEMA
    )
    gold.roll_up_gold(spark, source_path, tmp_path / "coarse")
    (status,) = lookups.current_status(spark, tmp_path / "coarse").rows.collect()
    assert status == ("a", time_at_step(10), 30.0, 0.75, "High", "stable")
    with pytest.raises(ValueError, match="7 minutes"):
        gold.roll_up_gold(spark, source_path, tmp_path / "coarse", minutes=7)


def test_legacy_rows_without_window_start_are_counted(spark, odd):
    result = gold.unite_legacy_gold(spark, odd.path("legacy_windows"), odd.gold_path)
    retained_count = result.rows.filter("origin = 'legacy'").count()
    dropped_count = result.report["rows_without_start"]
    assert (
        retained_count
        and dropped_count
        and retained_count + dropped_count
        == len(read_table_rows(odd.folder, "legacy_windows"))
    )


def test_legacy_gold_accepts_flattened_window_start_column(spark, tmp_path):
    legacy_df = spark.sql(
        "SELECT 'a' AS road_id, '2026-03-06 08:00:00' AS `window.start`"
    )
    legacy_df.write.parquet(f"{tmp_path}/legacy")
    combined_df = gold.unite_legacy_gold(
        spark, tmp_path / "legacy", tmp_path / "none"
    ).rows
    assert combined_df.select("window_start", "window_end").collect() == [
        (time_at_step(0), time_at_step(1))
    ]


def test_list_roads_skips_and_reports_unreadable_files(spark, tmp_path):
    assert lookups.list_roads(spark, tmp_path / "missing").rows.isEmpty()
    assert lookups.list_roads(spark, tmp_path).rows.isEmpty()
    # Simulate a truncated Parquet file: only the leading magic bytes are valid.
    (tmp_path / "cut off.parquet").write_text("PAR1 and no more")
    with pytest.raises(UnreadableInput):
        lookups.list_roads(spark, tmp_path)
    for windows in (rows.windows("a", [0.5]), rows.windows(None, [0.5]), []):
        rows.append_parquet_file(tmp_path, windows, rows.GOLD_SCHEMA)
    result = lookups.list_roads(spark, tmp_path)
    assert result.rows.collect() == [("a",)]
    unreadable_files = [f"file:{tmp_path}/cut off.parquet"]
    assert result.report == {
        "files": 4,
        "skipped": 1,
        "unreadable_files": unreadable_files,
    }


def test_list_roads_reports_file_with_corrupt_row_group(spark, tmp_path):
    rows.append_parquet_file(tmp_path, rows.windows("a", [0.5]), rows.GOLD_SCHEMA)
    path = tmp_path / "damaged.parquet"
    pq.write_table(pa.table({"road_id": ["b", "c"]}), path, row_group_size=1)
    # Deliberately corrupt the second row group, leaving the footer intact.
    with path.open("r+b") as file:
        file.seek(pq.read_metadata(path).row_group(1).column(0).data_page_offset)
        file.write(b"\xff" * 8)
    assert lookups.list_roads(spark, tmp_path).report["unreadable_files"] == [
        f"file:{path}"
    ]


def test_lookups_report_missing_data(spark, odd, tmp_path):
    result = lookups.current_status(spark, odd.gold_path, roads=["a", "nowhere"])
    assert [row.road_id for row in result.rows.collect()] == ["a"]
    assert result.report == {"no_data": False, "roads_without_data": ["nowhere"]}
    for job in (
        lookups.current_status,
        lookups.road_history,
        lookups.latest_file_updates,
    ):
        for gold_path in (tmp_path, tmp_path / "missing"):
            result = job(spark, gold_path)
            assert result.report["no_data"] and result.rows.isEmpty()


def test_road_history_respects_lookback_hours(spark, tmp_path):
    windows = rows.windows("a", [0.5] * 40) + rows.windows("b", [0.5])
    gold_path = rows.append_parquet_file(
        tmp_path,
        [*windows, rows.window("a", time_at_step(3), file_id=1)],
        rows.GOLD_SCHEMA,
    )
    history_df = lookups.road_history(spark, gold_path, hours=0.25, roads=["a"]).rows
    points = history_df.select("point_no", "window_start").collect()
    assert points == [(i, time_at_step(8 + i)) for i in range(1, 32)]
    latest_file_df = lookups.road_history(spark, gold_path, newest_file_only=True).rows
    assert latest_file_df.select("point_no", "window_start").collect() == [
        (1, time_at_step(3))
    ]


def test_unmatched_history_requests_are_reported(spark, odd, tmp_path):
    requests_path = odd.path("api_requests")
    result = lookups.serve_history_requests(
        spark, requests_path, odd.gold_path, tmp_path
    )
    unmatched_requests = read_table(
        spark, tmp_path, "request_id bigint, road_id string"
    ).collect()
    assert {row.road_id for row in unmatched_requests} == {None, "unknown"}
    assert result.report["requests_without_data"] == len(unmatched_requests)
