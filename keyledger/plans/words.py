"""Word-count jobs over the chat topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators import words as W
from keyledger.operators.records import int32_bytes
from keyledger.sources.topics import read_topic


def _words(spark: SparkSession, root: str) -> DataFrame:
    return W.word_rows(read_topic(spark, root, "words"))


def explode_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of each chat line."""
    return _words(spark, root)


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    return W.running_counts(_words(spark, root))


def windowed_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per 5-second tumbling window of record time."""
    return W.tumbling_counts(_words(spark, root), 5_000)


def hopping_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over 5-second windows starting every second."""
    return W.hopping_counts(_words(spark, root), 5_000, 1_000)


def flushed_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts since the last flush, flushing every second of stream time."""
    return W.flushed_counts(_words(spark, root), 1_000)


def flushed_word_count_by_partition(spark: SparkSession, root: str) -> DataFrame:
    return W.flushed_counts(_words(spark, root), 1_000, by_partition=True)


def top_words_per_window(spark: SparkSession, root: str) -> DataFrame:
    return W.top_words(_words(spark, root), 3_600_000, 10)


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten words of each clock hour that rose most against the day before."""
    return W.trending_words(_words(spark, root))


def encode_count_records(spark: SparkSession, root: str) -> DataFrame:
    """Flushed counts as keyed records: key = word bytes, value = 4-byte count."""
    c = flushed_word_count(spark, root)
    return c.select("flush_time", F.encode("word", "UTF-8").alias("key"), int32_bytes("count").alias("value"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Frequent words (at least 0.1% of tokens) with approximate counts."""
    from keyledger.operators.sketches import frequent_items
    w = _words(spark, root).filter(F.col("word") != "").select("word")
    return frequent_items(w, "word", support=0.001, error=0.0001)


def _stream_time(spark: SparkSession, root: str) -> DataFrame:
    """Tokens with their partition's stream time when their record arrived.

    Stream time is the latest record time among the partition's records at
    lower offsets, scanned per range of offsets so that no partition gathers
    into one task.
    """
    from keyledger.operators.prefix import prefix_scan
    recs = (read_topic(spark, root, "words").select("partition", "offset", "timestamp", "value")
            .distinct().withColumn("_us", F.unix_micros("timestamp")))
    seen = prefix_scan(recs, "partition", ["offset"], F.floor(F.col("offset") / 65536),
                       [("_stream_us", "max", "_us")], inclusive=False)
    words = W.word_rows(seen, dedupe=False)
    return words.join(seen.select("partition", "offset", "_stream_us"), ["partition", "offset"])


def watermarked_word_count(spark: SparkSession, root: str, delay_ms: int = 10_000,
                           size_ms: int = 5_000) -> DataFrame:
    """Five-second word counts with a watermark: records too late are dropped.

    Each topic partition's watermark is its stream time (the latest record
    time before the record, in offset order) minus ``delay_ms``. A token
    whose window ended at or before the watermark when it arrived is
    dropped; each window's count is final once emitted.
    """
    from keyledger.operators.windows import tumbling_start, window_bounds
    t = _stream_time(spark, root)
    start = tumbling_start("ts", size_ms)
    too_late = (start + F.lit(size_ms)) * F.lit(1000) <= F.col("_stream_us") - F.lit(delay_ms * 1000)
    kept = t.filter(F.col("_stream_us").isNull() | ~too_late).withColumn("_start", start)
    c = kept.groupBy("_start", "word").agg(F.count(F.lit(1)).alias("count"))
    return c.select(*window_bounds(F.col("_start"), size_ms), "word", "count")
