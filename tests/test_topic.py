"""Jobs over positions and commits, against going through the rows one at a time; all feeds are made up for the tests."""

import random
from datetime import timedelta

from test_guarantees import START, feed

from cdcbundle.plans.topic import (
    consumer_lag_hourly_of,
    consumer_lag_of,
    duplicate_deliveries_of,
    offset_rewinds_of,
    partition_offset_summary_of,
    read_from_committed_offsets_of,
)
from cdcbundle.schemas import CONSUMER_OFFSETS_SCHEMA


def commit_log(spark, rows):
    """Commits of (group, partition, offset, seconds after the start)."""
    known = {"topic": "changes"}
    made = [
        known | {"group_id": group, "partition": partition, "committed_offset": offset, "committed_at": START + timedelta(seconds=second)}
        for group, partition, offset, second in rows
    ]
    names = [f.name for f in CONSUMER_OFFSETS_SCHEMA.fields]
    return spark.createDataFrame([tuple(m.get(n) for n in names) for m in made], CONSUMER_OFFSETS_SCHEMA)


def test_hourly_backlog_with_rewinds_and_unordered_times(spark):
    draw = random.Random(5)
    records = [(partition, offset, draw.randrange(12 * 3600)) for partition in (0, 1) for offset in range(60)]
    commits = [(group, partition, draw.randrange(70), draw.randrange(0, 12 * 3600, 1800)) for group in "ab" for partition in (0, 1) for _ in range(12)]
    expected = {}
    times = [c[3] for c in commits]
    for hour in range(-(-min(times) // 3600), max(times) // 3600 + 1):
        for group in "ab":
            for partition in (0, 1):
                past = [(second, offset) for g, p, offset, second in commits if (g, p) == (group, partition) and second <= hour * 3600]
                if past:
                    waiting = sum(p == partition and offset >= max(past)[1] and second <= hour * 3600 for p, offset, second in records)
                    counted, backlog = expected.get((group, hour), (0, 0))
                    expected[group, hour] = counted + 1, backlog + waiting
    lags = consumer_lag_hourly_of(commit_log(spark, commits), feed(spark, *[(*r, {}) for r in records + records[:9]])).collect()
    at = START.replace(tzinfo=None)
    assert {(r["group_id"], (r["hour"] - at).total_seconds() / 3600): (r["partitions"], r["backlog"]) for r in lags} == expected


def test_no_whole_hour_between_commits_gives_no_backlog(spark):
    records = feed(spark, (0, 0, 0, {}))
    assert consumer_lag_hourly_of(commit_log(spark, [("a", 0, 0, 60), ("a", 0, 1, 120)]), records).count() == 0
    assert consumer_lag_hourly_of(commit_log(spark, []), records).count() == 0


def test_reading_on_from_the_latest_commit(spark):
    records = feed(spark, *[(partition, offset, offset, {}) for partition in (0, 1) for offset in (3, 4, 5, 5)])
    log = commit_log(spark, [("a", 0, 4, 1), ("a", 0, 5, 2), ("b", 1, 9, 3)])
    found = read_from_committed_offsets_of(records, log, "a").collect()
    assert sorted((r["partition"], r["offset"]) for r in found) == [(0, 5), (1, 3), (1, 4), (1, 5)]


def test_payloads_delivered_twice(spark):
    records = feed(spark, (0, 0, 0, None), (0, 0, 0, None), (1, 5, 2, None), (0, 1, 3, {}))
    (row,) = duplicate_deliveries_of(records).collect()
    assert (row["copies"], row["span_ms"]) == (2, 2000)


def test_rewinds_and_current_lag(spark):
    log = commit_log(spark, [("a", 0, 4, 1), ("a", 0, 2, 2), ("a", 0, 3, 3), ("a", 1, 1, 1)])
    assert offset_rewinds_of(log).count() == 1
    records = feed(spark, *[(0, offset, offset, {}) for offset in range(6)])
    lag = {r["partition"]: r.asDict() for r in consumer_lag_of(log, records).collect()}
    assert lag[0]["lag"] == 3
    (summary,) = partition_offset_summary_of(records).collect()
    assert summary["partition"] == 0
