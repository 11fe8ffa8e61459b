"""The nightly load: land a day's records, quarantine what is refused, merge the changes, and log the run.

A run writes its tables into a folder of its own and then adds one row to the
load log, which names that folder.  Readers follow the log, so a run counts as a
whole or not at all: what a broken one left behind is never read, and repeating
a finished one changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cdcbundle.functions.time import utc_day
from cdcbundle.operators.decode import ACCEPTED
from cdcbundle.plans.feed import change_records, field_values
from cdcbundle.plans.landing import land_changes
from cdcbundle.plans.state import DELETE_OP, landed_row_changes, newest_changes
from cdcbundle.session import run_folder
from cdcbundle.sources.sinks import write_table
from cdcbundle.sources.tables import path_exists
from cdcbundle.streaming.field_state import current_rows, start_table

COUNTS = ("records", "tombstones", "rejected", "accepted", "inserted", "updated", "deleted", "rows_after")
LOG = "day date, run string, " + ", ".join(f"{name} bigint" for name in COUNTS)
# What the merge reads of the landing table.
LANDED = (
    "partition int, offset bigint, op string, ts_ms bigint, lsn string, has_after boolean, field_row_id int, organization_id int, branch_id int, "
    "entity_field_id int, record_id int, value string, value_json string, updated_by int, updated_at timestamp, deleted_at timestamp, outcome string"
)


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Finished runs: their day, folder and counts; the first row, without a day, is the start."""
    return spark.read.schema(LOG).parquet(f"{folder}/log")


def _log_run(spark: SparkSession, folder: str, day: date | None, run: str, counts: dict[str, int]) -> None:
    row = (day, run, *(counts.get(name, 0) for name in COUNTS))
    spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")


def begin_loads(export: DataFrame, folder: str) -> None:
    """Start the state table under ``folder`` with the exported rows, unless it has begun."""
    spark = export.sparkSession
    if not path_exists(spark, f"{folder}/log"):
        run = f"{folder}/runs/{uuid.uuid4().hex}"
        counted = Observation()
        start_table(export.observe(counted, F.count("*").alias("rows_after")), f"{run}/changes")
        _log_run(spark, folder, None, run, counted.get)


def load_day(records: DataFrame, day: date, folder: str) -> None:
    """Load the records that arrived on the UTC ``day``; a day that is in the log is left as it is."""
    spark = records.sparkSession
    done = load_log(spark, folder).collect()  # one row per day loaded
    if any(row["day"] == day for row in done):
        return
    begin = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    rows = records.filter((F.col("timestamp") >= F.lit(begin)) & (F.col("timestamp") < F.lit(begin + timedelta(days=1))))
    run = f"{folder}/runs/{uuid.uuid4().hex}"
    landing = land_changes(rows, f"{run}/landed")
    landed = spark.read.schema(LANDED).parquet(f"{run}/landed")
    write_table(newest_changes(landed_row_changes(landed.filter(F.col("outcome") == ACCEPTED))), f"{run}/changes")

    changes = spark.read.parquet(f"{run}/changes")
    new = changes.withColumn("new", F.lit(True))
    known = spark.read.schema(changes.schema).parquet(*(f"{row['run']}/changes" for row in done))
    known = known.join(new, "id", "left_semi").withColumn("new", F.lit(False))
    version = F.struct("order", "op", "new")
    both = known.union(new).groupBy("id").agg(F.max(F.when(~F.col("new"), version)).alias("before"), F.max(version).alias("after"))
    was, lives = (F.coalesce(F.col(f"{when}.op") != DELETE_OP, F.lit(False)) for when in ("before", "after"))
    moved = both.agg(
        F.count_if(lives & ~was).alias("inserted"), F.count_if(lives & was & F.col("after.new")).alias("updated"), F.count_if(was & ~lives).alias("deleted")
    ).first()
    start = next(row["rows_after"] for row in done if row["day"] == max((r["day"] for r in done if r["day"]), default=None))
    tombstones = landing["records"] - landing["accepted"] - landing["rejected"]
    counts = landing | {"tombstones": tombstones} | moved.asDict()
    _log_run(spark, folder, day, run, counts | {"rows_after": start + moved["inserted"] - moved["deleted"]})


def loaded_state(spark: SparkSession, folder: str) -> DataFrame:
    """The field rows that exist after all finished runs."""
    return current_rows(spark, *(f"{row['run']}/changes" for row in load_log(spark, folder).collect()))


def load_all_days(export: DataFrame, records: DataFrame, folder: str) -> DataFrame:
    """Load every day that has records, in order; return the log of those days.

    The records of the days to load are first dealt out by day, so that no run
    reads those of other days.
    """
    begin_loads(export, folder)
    spark, day_of = records.sparkSession, utc_day(F.col("timestamp"))
    done = {row["day"] for row in load_log(spark, folder).collect()}
    days = sorted({row["day"] for row in records.select(day_of.alias("day")).distinct().collect()} - done)
    if days:
        arrived = f"{folder}/arrived/{uuid.uuid4().hex}"
        waiting = records.withColumn("_day", day_of).filter(F.col("_day").isin(days))
        waiting.write.partitionBy("_day").parquet(arrived)
        dealt = spark.read.schema(waiting.schema).parquet(arrived)
    for day in days:
        load_day(dealt.filter(F.col("_day") == day).drop("_day"), day, folder)
    return load_log(spark, folder).filter("day IS NOT NULL").select("day", *COUNTS)


def daily_state_load(spark: SparkSession, folder: str) -> DataFrame:
    """The load log of the feed in ``folder``, one run per UTC day of arrival."""
    return load_all_days(field_values(spark, folder), change_records(spark, folder), run_folder(spark, "daily_state_load"))
