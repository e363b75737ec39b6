"""Topic tables: reading, de-duplicating landed copies, partition scans.

A topic table holds log records as landed by an at-least-once copier: a
record is named by (topic, partition, offset) and may appear more than
once, each copy identical in every column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.schemas import RECORD, TOPIC_TABLES, UPLOAD_LINES

RECORD_ID = ["topic", "partition", "offset"]


def table_path(root: str, table: str) -> str:
    """Path of a parquet table under a folder of tables."""
    return os.path.join(root, f"{table}.parquet")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Read one topic table ('orders', 'users', 'items' or 'words')."""
    return read_table(spark, root, TOPIC_TABLES[topic]).select(*RECORD.fieldNames())


def read_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, UPLOAD_LINES)


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read a topic as a stream from its earliest record.

    On files the stream reads every file present and then each new one;
    ``max_files_per_trigger`` bounds an increment. For a Kafka deployment
    pass ``fmt='kafka'`` with ``subscribe``, ``startingOffsets=earliest``
    and ``maxOffsetsPerTrigger`` in ``options``: the envelope columns are
    the same (that path cannot be exercised without a broker).
    """
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path)
    return df.select(*RECORD.fieldNames())


def land_in_lots(records: DataFrame, path: str, max_records: int = 500) -> None:
    """Write topic records as files of at most ``max_records`` each.

    A stream that reads one file at a time then works in increments of that
    many records, whatever the size of the table they came from.
    """
    records.select(*RECORD.fieldNames()).write.option("maxRecordsPerFile", max_records).parquet(path)


def write_topic(records: DataFrame, path: str) -> None:
    """Write a topic's records laid out by partition and sorted by offset within it.

    Readers of one partition or of a range of offsets skip the rest.
    """
    (records.repartition("partition", F.floor(F.col("offset") / 65536)).sortWithinPartitions("partition", "offset")
        .write.mode("overwrite").partitionBy("partition").parquet(path))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per log record, dropping landed copies.

    Copies are identical in every column, so ``distinct`` over the record
    columns keeps exactly one row per (topic, partition, offset). It is one
    hash aggregate on the row itself, partially applied before its shuffle;
    the rows hash on their offsets, so no group is hot.
    """
    return df.distinct()


def utf8(c):
    """Binary key or value read as UTF-8 text; null stays null."""
    return F.expr(f"CAST({c} AS STRING)") if isinstance(c, str) else c.cast("string")


def partition_scan(df: DataFrame, partitions: list[int]) -> DataFrame:
    """Records of the assigned partitions only, with their metadata.

    The partition filter is a plain column predicate, so it is pushed to
    the parquet scan (row groups of other partitions are skipped by their
    statistics, and whole files are skipped when the table is laid out by
    partition).
    """
    return (df.filter(F.col("partition").isin(partitions))
              .select("partition", "offset", "timestamp", "key", "value")
              .distinct()
              .select("partition", "offset", "timestamp",
                      utf8("key").alias("key_text"), utf8("value").alias("value_text")))
