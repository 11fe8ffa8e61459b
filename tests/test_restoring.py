"""Consumers, repairs, rollbacks and subscriptions, on small feeds made up for each test."""

import json
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdcbundle.operators.positions import with_offsets, within
from cdcbundle.plans import daily, landing, published
from cdcbundle.plans import feed as plans_feed
from cdcbundle.plans.bundles import backfill_bundles, encoded_bundles
from cdcbundle.schemas import DUMP_SCHEMA, FIELD_VALUES_SCHEMA
from cdcbundle.sources.tables import read_changes, topic_options

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def change(second, op="u", before=None, after=None, lsn=None, **more):
    source = {"ts_ms": int(START.timestamp() + second) * 1000, "lsn": lsn if lsn is not None else second}
    return {"op": op, "before": before, "after": after, "source": source} | more


def image(row, record=1, field=3, value="v", **more):
    return {"id": row, "record_id": record, "organization_id": 7, "entity_field_id": field, "value": value} | more


def feed(spark, *messages, offsets=None):
    """Messages of one partition, appended two seconds apart."""
    rows = [
        ("changes", 0, offset, START + timedelta(seconds=2 * offset), 0, None, json.dumps(message).encode())
        for offset, message in zip(offsets or range(len(messages)), messages)
    ]
    return spark.createDataFrame(rows, DUMP_SCHEMA)


def export(spark, *rows):
    made = []
    for row in rows:
        known = {"branch_id": 1, "created_by": 1, "updated_by": 1, "created_at": START, "updated_at": START} | row
        made.append(tuple(known.get(name) for name in FIELD_VALUES_SCHEMA.names))
    return spark.createDataFrame(made, FIELD_VALUES_SCHEMA)


def test_documents_do_not_depend_on_order_or_repeats(spark):
    records = feed(
        spark,
        change(1, "c", after=image(1, value="old")),
        change(5, after=image(1, value="new")),
        change(2, "c", after=image(2, field=4, value=None)),
        change(3, "c", after=image(3, value="greater row id")),
        change(4, "c", after=image(4, record=2)),
        change(6, after=image(4, record=9, value="moved"), before=image(4, record=2)),
        change(7, "c", after=image(5, record=5)),
        change(8, "d", before={"id": 5}),
        change(9, "c", after=image(6, record=6, deleted_at="2026-03-01T00:00:00Z")),
        change(10, "t"),
    )
    bundles = encoded_bundles(records)
    found = {r["record_key"]: (r["fields"], r["field_count"]) for r in published.documents_of(bundles).collect()}
    assert found == {"1_7": ({3: "greater row id", 4: None}, 2), "9_7": ({3: "moved"}, 1)}
    again = published.documents_of(bundles.union(bundles).orderBy(F.desc("value")))
    assert {r["record_key"]: (r["fields"], r["field_count"]) for r in again.collect()} == found


def test_only_bundles_with_recovered_messages_are_built_anew(spark):
    odd = image(2, sync_token="x")
    records = feed(spark, *(change(n, after=image(n + 1)) for n in range(3)), change(4, after=odd), change(5, after=odd | {"record_id": 8}), offsets=[0, 1, 2, 2, 9])
    records = records.withColumn("partition", F.when(F.col("value").contains("sync_token"), 1).otherwise(0))
    rows = {r["key"]: r for r in published.repaired_bundles(records.union(records)).collect()}
    assert {k: (r["message_count"], r["recovered"], r["replaces"]) for k, r in rows.items()} == {"1_7": (2, 1, True), "8_7": (1, 1, False)}
    assert [tuple(p) for p in rows["1_7"]["positions"]] == [(0, 2), (1, 2)] and "sync_token" not in rows["1_7"]["payload"]
    assert published.repaired_bundles(records.filter("partition = 0")).count() == 0


def test_offset_intervals_match_sets():
    draw, seen, intervals = np.random.default_rng(1), set(), np.empty((0, 2), np.int64)
    for _ in range(200):
        offsets = np.unique(draw.integers(0, 300, 5))
        assert within(intervals, offsets).tolist() == [o in seen for o in offsets.tolist()]
        fresh = offsets[~within(intervals, offsets)]
        seen |= set(fresh.tolist())
        intervals = with_offsets(intervals, fresh)
        assert [o for a, b in intervals.tolist() for o in range(a, b + 1)] == sorted(seen)
        assert (intervals[1:, 0] > intervals[:-1, 1] + 1).all()


@pytest.mark.parametrize("start, expected", [("earliest", [0, 1, 4, 5]), ("latest", []), (START + timedelta(seconds=3), [4, 5]), ({0: 1}, [1, 4, 5])])
def test_subscribing_from_a_start(spark, tmp_path, start, expected):
    path = str(tmp_path / "dump")
    feed(spark, *(change(n) for n in range(5)), offsets=[0, 1, 4, 5, 5]).write.parquet(path)
    stream = read_changes(spark, "broker:9092", "changes", "readers", start, dump=path)
    writer = stream.writeStream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True)
    writer.start(str(tmp_path / "out"), format="parquet").awaitTermination()
    assert sorted(r["offset"] for r in spark.read.schema(DUMP_SCHEMA).parquet(str(tmp_path / "out")).collect()) == expected


def test_topic_options_for_a_time():
    options = topic_options("broker:9092", "changes", "readers", START)
    assert options["startingTimestamp"] == str(int(START.timestamp() * 1000)) and "startingOffsets" not in options


@pytest.mark.parametrize("broken_at", [None, "land_changes", "write_table", "_log_run"])
def test_daily_loads_count_as_a_whole(spark, tmp_path, monkeypatch, broken_at):
    day = 43_200  # messages are appended two seconds apart
    start = export(spark, *({"id": n, "organization_id": 7, "entity_field_id": 3, "record_id": 1, "value": "first"} for n in (1, 2)))
    messages = [change(1, after=image(1)), change(9, "d", before=image(2)), change(3, "c", after=image(3)), {"odd": 1}, change(2, after=image(2)), change(8, "d", before=image(3))]
    records = feed(spark, *messages, offsets=[0, 1, 2, 3, day, day + 1])
    records, folder = records.union(records), str(tmp_path / "loads")
    if broken_at:
        daily.begin_loads(start, folder)
        whole = getattr(daily, broken_at)

        def stopped(*args):
            if broken_at != "_log_run":
                whole(*args)
            raise RuntimeError("stopped")

        monkeypatch.setattr(daily, broken_at, stopped)
        with pytest.raises(RuntimeError):
            daily.load_all_days(start, records, folder)
        monkeypatch.setattr(daily, broken_at, whole)
    for _ in range(2):
        found = sorted(tuple(r)[1:] for r in daily.load_all_days(start, records, folder).collect())
        assert found == [(2, 0, 0, 2, 0, 0, 1, 1), (4, 0, 1, 3, 1, 1, 1, 2)]
    assert [(r["id"], r["value"]) for r in daily.loaded_state(spark, folder).collect()] == [(1, "v")]


@pytest.fixture
def decoded(monkeypatch):
    """How many records each call of the decoder was given."""
    counts, decode = [], plans_feed.decode_envelopes

    def counted(records, **options):
        counts.append(records.count())
        return decode(records, **options)

    monkeypatch.setattr(plans_feed, "decode_envelopes", counted)
    return counts


def test_landing_counts_positions_as_it_writes(spark, tmp_path):
    """The counts need no second pass over the records; of differing copies of a position, a tombstone gives way.  All rows are made up."""
    records = feed(spark, change(1, after=image(1)), change(2, after=image(2)), {"odd": 1}, change(4), change(5), offsets=[0, 0, 1, 2, 3])
    records = records.withColumn("value", F.when(F.col("offset") < 2, F.col("value")))
    gone = records.filter("offset = 0").withColumn("value", F.lit(None).cast("binary"))
    for n, rows in enumerate([records, gone.union(records), records.union(gone), gone.union(gone), records.limit(0)]):
        counts = landing.land_changes(rows, str(tmp_path / str(n)))
        expected = (4, 1, 1) if n < 3 else (int(n == 3), 0, 0)
        assert (counts["records"], counts["accepted"], counts["rejected"]) == expected
        assert n >= 3 or spark.read.parquet(str(tmp_path / str(n))).count() == 2


def test_a_day_without_records_is_logged(spark, tmp_path):
    folder = str(tmp_path / "loads")
    daily.begin_loads(export(spark), folder)
    daily.load_day(feed(spark, change(1, after=image(1))), START.date() - timedelta(days=1), folder)
    assert [tuple(r)[2:] for r in daily.load_log(spark, folder).filter("day IS NOT NULL").collect()] == [(0,) * 8]


def test_repair_decodes_again_only_what_it_bundles(spark, decoded):
    """Of five records one is refused, and one more is in its bundle."""
    records = feed(spark, *(change(n, after=image(n + 1)) for n in range(4)), change(4, after=image(9, sync_token="x")), offsets=[0, 1, 2, 3, 3])
    records = records.withColumn("partition", F.when(F.col("value").contains("sync_token"), 1).otherwise(0))
    assert [r["message_count"] for r in published.repaired_bundles(records).collect()] == [2]
    assert decoded == [5, 1, 1]
