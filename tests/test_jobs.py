"""Jobs checked against brute-force Python computations on the small tables."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from cdcbundle.plans import bundles, landing, monitoring, topic
from cdcbundle.plans.feed import change_records


@pytest.fixture(scope="module")
def landed(spark, small):
    """The landing table, collected: small enough for brute force."""
    rows = landing.decode_changes(spark, small).select(
        "partition", "offset", F.unix_millis("arrival").alias("arrival_ms"), "record_key", "op", "organization_id",
        "field_row_id",
    )
    return rows.collect()


def test_landing_has_one_row_per_position(landed):
    positions = [(r.partition, r.offset) for r in landed]
    assert len(positions) == len(set(positions))


def test_backfill_bundles_hold_every_accepted_position_once(spark, small, landed):
    out = bundles.group_changes_backfill(spark, small).collect()
    seen = Counter((p.partition, p.offset) for b in out for p in b.positions)
    assert set(seen) == {(r.partition, r.offset) for r in landed}
    assert max(seen.values()) == 1
    assert sum(b.message_count for b in out) == len(landed)
    expected = Counter((r.record_key, r.arrival_ms - r.arrival_ms % 2000) for r in landed)
    got = {(b.key, int(b.window_start.timestamp() * 1000)): b.message_count for b in out}
    assert got == dict(expected)
    for b in out:
        assert [tuple(p) for p in b.positions] == sorted(tuple(p) for p in b.positions)


def test_backfill_does_not_depend_on_partitioning(spark, small):
    records = change_records(spark, small)
    a = bundles.backfill_bundles(records).select("key", "window_start", "payload")
    b = bundles.backfill_bundles(records.repartition(7, "value")).select("key", "window_start", "payload")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_accounting_balances(spark, small):
    rows = bundles.ingest_accounting(spark, small).collect()
    assert all(r.records == r.tombstones + r.rejected + r.accepted and r.bundled == r.accepted for r in rows)


def test_op_mix_daily_matches_brute_force(spark, small, landed):
    got = {(r.organization_id, r.day.isoformat(), r.op): r.messages for r in monitoring.op_mix_daily(spark, small).collect()}
    import datetime

    expected = Counter()
    for r in landed:
        day = datetime.datetime.fromtimestamp(r.arrival_ms / 1000, datetime.timezone.utc).date().isoformat()
        org = None if r.record_key == "defaultKey" else r.organization_id
        expected[(org, day, r.op)] += 1
    assert got == dict(expected)


def test_hot_keys_top_matches_brute_force(spark, small, landed):
    got = [(r.rank, r.record_key, r.messages) for r in monitoring.hot_keys_top(spark, small).collect()]
    counts = Counter(r.record_key for r in landed)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    assert sorted(got) == [(i + 1, k, n) for i, (k, n) in enumerate(ranked)]


def test_hot_keys_approx_keeps_heavy_keys(spark, small, landed):
    import datetime

    per_day = defaultdict(Counter)
    for r in landed:
        day = datetime.datetime.fromtimestamp(r.arrival_ms / 1000, datetime.timezone.utc).date()
        per_day[day][r.record_key] += 1
    got = {(r.day, r.record_key): r.estimated_messages for r in monitoring.hot_keys_approx(spark, small).collect()}
    for day, counts in per_day.items():
        n = sum(counts.values())
        for key, c in counts.items():
            if c >= 0.01 * n:
                assert (day, key) in got
            if c < 0.005 * n:
                assert (day, key) not in got
            if (day, key) in got:
                assert abs(got[(day, key)] - c) <= 0.005 * n


def test_offset_gaps_match_brute_force(spark, small):
    rows = change_records(spark, small).select("topic", "partition", "offset").distinct().collect()
    per = defaultdict(list)
    for r in rows:
        per[(r.topic, r.partition)].append(r.offset)
    expected = set()
    for (t, p), offs in per.items():
        offs.sort()
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                expected.add((t, p, a + 1, b - 1, b - a - 1))
    got = {tuple(r) for r in topic.offset_gaps(spark, small).collect()}
    assert got == expected


def test_jobs_run_on_odd_tables(spark, data_dir):
    odd = os.path.join(data_dir, "..", "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    for job in (bundles.group_changes_backfill, monitoring.op_mix_daily, topic.partition_offset_summary):
        job(spark, odd).count()
