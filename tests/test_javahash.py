from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from keyledger.functions.javahash import java_hash, key_partition, masked_hash


def jvm_string_hash(s: str) -> int:
    """Reference: the JVM's String.hashCode over UTF-16 code units."""
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


CASES = [("Jack", 2300927, 2, 5), ("Mike", 2398230, 0, 0), ("iphone", 965220005, 2, 5),
         ("iwatch", 971480582, 2, 2), ("北京", 679541, 2, 5), ("\U0001F600", 1772899, 1, 1),
         ("polygenelubricants", 0, 0, 0)]


def test_known_keys(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "k string")
    rows = df.select("k", masked_hash("k").alias("h"), key_partition("k", 3).alias("p3"),
                     key_partition("k", 6).alias("p6")).collect()
    got = {r.k: (r.h, r.p3, r.p6) for r in rows}
    for k, h, p3, p6 in CASES:
        assert got[k] == (h, p3, p6), k


def test_null_key_goes_to_partition_zero(spark):
    df = spark.createDataFrame([(None,)], "k string")
    assert df.select(key_partition("k", 3).alias("p")).first().p == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_matches_jvm_hash(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", java_hash("k").alias("h")).collect()
    for r in rows:
        assert r.h == jvm_string_hash(r.k)
