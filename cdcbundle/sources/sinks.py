"""Writers for tables, quarantine folders, output topics and text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as a new Parquet table; a table that is there already is never replaced unasked."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_records(records: DataFrame, target: str, kafka: dict[str, str] | None = None) -> None:
    """Publish output records (``topic``, ``key``, ``value``).

    With ``kafka`` options the records go to the topic through Spark's Kafka
    sink, at least once; otherwise they are written as Parquet under ``target``.
    """
    if kafka:
        records.select("topic", "key", "value").write.format("kafka").options(**kafka).save()
    else:
        write_table(records, target)


def write_text_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row, such as a message log."""
    lines.select(column).write.text(path)
