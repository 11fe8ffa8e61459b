"""What the jobs promise, on small feeds made up for each test."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from cdcbundle.plans.landing import land_changes, land_recovered_changes
from cdcbundle.plans.monitoring import hot_keys_top_of, value_json_profile_of
from cdcbundle.plans.topic import consumer_lag_hourly_of, dump_duplicate_rows_of, stalled_consumers_of
from cdcbundle.schemas import CONSUMER_OFFSETS_SCHEMA, DUMP_SCHEMA, FIELD_VALUES_SCHEMA

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def feed(spark, *rows):
    """A feed of (partition, offset, seconds after the start, fields of the after image or None for a broken payload)."""
    made = []
    for partition, offset, second, image in rows:
        at = START + timedelta(seconds=second)
        source = {"ts_ms": int(at.timestamp() * 1000)}
        after = None if image is None else {"id": offset, "organization_id": 7, "record_id": 1, "entity_field_id": 3} | image
        value = b'{"op":' if image is None else json.dumps({"op": "u", "after": after, "source": source}).encode()
        made.append(("changes", partition, offset, at, 0, None, value))
    return spark.createDataFrame(made, DUMP_SCHEMA)


def test_landing_writes_changes_and_rejects(spark, tmp_path):
    path, log = str(tmp_path / "landed"), str(tmp_path / "log")
    land_changes(feed(spark, (0, 0, 0, {"value": "blue"}), (0, 1, 1, None)), path, log)
    rows = {r["outcome"]: r for r in spark.read.parquet(path).collect()}
    assert rows["accepted"]["value"] == "blue" and rows["accepted"]["record_key"] == "1_7"
    assert bytes(rows["malformed"]["rejected_value"]) == b'{"op":'
    assert spark.read.text(log).count() == 1


def test_a_missing_json_value_counts_as_null(spark):
    profile = value_json_profile_of(feed(spark, (0, 0, 0, {}), (0, 1, 0, {"value_json": None}), (0, 2, 0, {"value_json": {"a": 1}})))
    assert {r["kind"]: r["images"] for r in profile.collect()} == {"null": 2, "object": 1}


def commits(spark, *rows):
    """Offset commits of one group on partition 0: (committed offset, seconds after the start)."""
    made = [("g", "changes", 0, offset, START + timedelta(seconds=second), None, None) for offset, second in rows]
    return spark.createDataFrame(made, CONSUMER_OFFSETS_SCHEMA)


def test_backlog_counts_records_from_the_committed_offset_up_to_the_hour(spark):
    records = feed(spark, (0, 4, 0, {}), (0, 5, 3600, {}), (0, 5, 3600, {}), (0, 6, 3601, {}), (0, 9, 7200, {}), (1, 9, 0, {}))
    lags = consumer_lag_hourly_of(commits(spark, (5, 0), (6, 3601), (4, 7201), (4, 10800)), records)
    assert [(r["partitions"], r["backlog"]) for r in lags.orderBy("hour").collect()] == [(1, 0), (1, 1), (1, 2), (1, 4)]


@pytest.mark.parametrize("arrival, stalls", [(10, 1), (11, 0)])
def test_a_group_stalls_only_if_a_record_was_waiting_at_the_first_commit(spark, arrival, stalls):
    records = feed(spark, (0, 4, 0, {}), (0, 5, arrival, {}))
    found = stalled_consumers_of(commits(spark, (5, 10), (5, 10), (5, 20), (6, 30)), records).collect()
    assert [(r["committed_offset"], r["commits"]) for r in found] == [(5, 2)] * stalls


def test_copies_of_a_position_that_differ_only_in_a_null_are_told_apart(spark):
    rows = [("changes", 0, offset, START, kind, key, b"x") for offset, kind, key in ((0, 0, None), (0, 0, None), (1, 0, None), (1, 0, b""), (2, 0, None))]
    found = dump_duplicate_rows_of(spark.createDataFrame(rows, DUMP_SCHEMA)).collect()
    assert {r["offset"]: (r["rows"], r["identical"]) for r in found} == {0: (2, True), 1: (2, False)}


def test_ties_among_hot_keys_go_by_key_and_shares_count_all_messages(spark):
    records = feed(spark, *[(0, n, n, {"record_id": record}) for n, record in enumerate((3, 3, 2, 2, 1))])
    top = hot_keys_top_of(records, 2).orderBy("rank").collect()
    assert [(r["rank"], r["record_key"], r["share"]) for r in top] == [(1, "2_7", 0.4), (2, "3_7", 0.4)]
    assert hot_keys_top_of(records.limit(0)).count() == 0


def exported(spark, *rows):
    """Exported field rows: (id, value)."""
    made = [(id_, 7, None, 3, 1, value, None, 1, 1, None, START, START, None) for id_, value in rows]
    return spark.createDataFrame(made, FIELD_VALUES_SCHEMA)


def test_recovered_changes_are_written_apart(spark, tmp_path):
    records = feed(spark, (0, 0, 0, {"value": "plain"}), (0, 1, 1, {"value": "back", "sync_token": 5}))
    land_recovered_changes(records, str(tmp_path / "recovered"))
    assert [r["value"] for r in spark.read.parquet(str(tmp_path / "recovered")).collect()] == ["back"]
