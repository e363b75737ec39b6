"""The 32-bit string hash of the JVM, and the partition it routes a key to.

A producer's hash partitioner sends a key to ``(h & 0x7fffffff) % n``, where
``h`` is the key string's hash: the sum over its UTF-16 code units ``u_i``
of ``u_i * 31^(len-1-i)``, modulo 2^32. Spark's own ``hash`` is Murmur3 and
gives other partitions, so the fold is written out here as a JVM-side
expression: the string is encoded as UTF-16BE, cut into 16-bit units, and
folded with ``aggregate``. The fold keeps the running value below 2^32 with
a mask, so no step overflows a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK32 = 4294967295
_MASK31 = 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_hash_unsigned(s) -> Column:
    """The hash as an unsigned 32-bit value in a bigint (null for null)."""
    units = F.regexp_extract_all(F.hex(F.encode(_col(s), "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    return F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda acc, u: (acc * 31 + F.conv(u, 16, 10).cast("bigint")).bitwiseAND(F.lit(_MASK32)))


def java_hash(s) -> Column:
    """The signed 32-bit hash, as the JVM returns it."""
    u = java_hash_unsigned(s)
    return F.when(u >= 2147483648, u - 4294967296).otherwise(u).cast("int")


def masked_hash(s) -> Column:
    """``h & 0x7fffffff`` of a string key."""
    return (java_hash_unsigned(s)).bitwiseAND(F.lit(_MASK31)).cast("int")


def masked_int_hash(i) -> Column:
    """``h & 0x7fffffff`` of an integer key: its own low 32 bits."""
    return (_col(i).cast("bigint")).bitwiseAND(F.lit(_MASK31)).cast("int")


def key_partition(s, n: int) -> Column:
    """Partition a string key is routed to among ``n``; a null key goes to 0."""
    return F.coalesce(F.pmod(masked_hash(s), F.lit(n)), F.lit(0)).cast("int")
