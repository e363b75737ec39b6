"""Loaders for CSV files dropped into the landing folder.

The input is the landing files' lines as a table (file_name, line_no,
line). Files are exports with no header and no quoting: a line is split at
commas, absorbing the white space around each, trailing empty fields are
dropped, and exactly four fields are kept. Nothing else is trimmed, so a
byte-order mark or leading spaces stay in the first field and trailing
spaces in the last. Lines that cannot be loaded are kept with a reason
('blank', 'field_count', 'bad_time', 'bad_number'), so no line is lost
silently. Every step is a column expression.

A file uploaded twice holds the same (file_name, line_no) twice; each line
counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.functions.javahash import key_partition
from keyledger.operators.decode import keep_rows

KINDS = ("orders", "users", "items")

_INT = r"\A-?[0-9]+\z"
# A decimal number with optional sign and exponent; blanks around it allowed.
_DECIMAL = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*\z"
_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def kind_of(file_name) -> Column:
    """'orders', 'users' or 'items' from the last such segment of the file's path, else null."""
    seg = F.regexp_extract(file_name, r"^(?:.*/)?(orders|users|items)/", 1)
    return F.when(seg != "", seg)


def split_fields(line: Column) -> tuple[Column, Column]:
    """(fields, blank) of a raw line."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    blank = no_cr.rlike(r"\A\s*\z")
    # Removing the trailing run of separators first drops exactly the
    # trailing empty fields that the split would produce.
    body = F.regexp_replace(no_cr, r"\s*,[\s,]*\z", "")
    fields = F.split(body, r"\s*,\s*", -1)
    return fields, blank


def _int_field(c: Column) -> Column:
    return F.when(c.rlike(_INT), c.try_cast("bigint"))


def _int_ok(c: Column) -> Column:
    v = _int_field(c)
    return v.isNotNull() & v.between(-2147483648, 2147483647)


def parse_time(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, or null when unreadable.

    Fields must be in range; a day past the month's end (up to 31) becomes
    the month's last day, as a lenient date resolver does.
    """
    parts = [F.regexp_extract(c, _TIME, i).try_cast("int") for i in range(1, 7)]
    y, mo, d, h, mi, s = parts
    fits = (c.rlike(_TIME) & mo.between(1, 12) & d.between(1, 31) & h.between(0, 23)
            & mi.between(0, 59) & s.between(0, 59))
    first = F.make_date(y, F.when(fits, mo), F.lit(1))
    day = F.least(d, F.dayofmonth(F.last_day(first)))
    ts = F.try_make_timestamp(y, mo, day, h, mi, s.cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(fits, ts)


def _lines(lines: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    kind = kind_of(F.col("file_name"))
    rows = (lines.withColumn("kind", kind).filter(kind.isin(list(kinds)))
                 .distinct())
    fields, blank = split_fields(F.col("line"))
    return rows.select("file_name", "line_no", "line", "kind", fields.alias("_f"), blank.alias("_blank"))


def _reason(blank: Column, fields: Column, checks: list[tuple[str, Column]]) -> Column:
    r = F.when(blank, F.lit("blank")).when(F.size(fields) != 4, F.lit("field_count"))
    for reason, ok in checks:
        r = r.when(~ok, F.lit(reason))
    return r


def _checks(kind: str) -> tuple[list[tuple[str, Column]], Column, Column]:
    """(checks, time, number) of the fourth field (and third, for orders)."""
    # ``get`` reads past the end as null: lines with too few fields are
    # rejected by the field count, but their checks may still be evaluated.
    f = [F.get(F.col("_f"), i) for i in range(4)]
    if kind == "orders":
        ts = parse_time(f[2])
        return ([("bad_time", ts.isNotNull()), ("bad_number", _int_ok(f[3]))], ts,
                _int_field(f[3]).try_cast("int"))
    if kind == "users":
        return [("bad_number", _int_ok(f[3]))], F.lit(None).cast("timestamp"), _int_field(f[3]).try_cast("int")
    ok = f[3].rlike(_DECIMAL)
    num = F.when(ok, F.trim(f[3], F.lit("\u0000 \t\n\r\f\u000b")).try_cast("double"))
    return [("bad_number", ok)], F.lit(None).cast("timestamp"), num


def _parsed(lines: DataFrame, kind: str) -> DataFrame:
    d = _lines(lines, (kind,))
    checks, ts, num = _checks(kind)
    return d.select("*", _reason(F.col("_blank"), F.col("_f"), checks).alias("reason"),
                    ts.alias("_ts"), num.alias("_n"))


def load_orders(lines: DataFrame, partitions: int = 3) -> DataFrame:
    """Accepted order lines as keyed order records (key: buyer, JSON value)."""
    from keyledger.operators.records import order_json
    d = keep_rows(_parsed(lines, "orders"), F.col("reason").isNull())
    f = [F.get(F.col("_f"), i) for i in range(4)]
    out = d.select("file_name", "line_no", f[0].alias("user_name"), f[1].alias("item_name"),
                   F.col("_ts").alias("ts"), F.col("_n").alias("quantity"))
    return out.select("*", key_partition("user_name", partitions).alias("partition"),
                      order_json().alias("value"))


def load_users(lines: DataFrame, partitions: int = 3) -> DataFrame:
    """Accepted user lines as keyed profile records (key: name, JSON value)."""
    d = keep_rows(_parsed(lines, "users"), F.col("reason").isNull())
    f = [F.get(F.col("_f"), i) for i in range(4)]
    out = d.select("file_name", "line_no", f[0].alias("name"), f[1].alias("address"),
                   f[2].alias("gender"), F.col("_n").alias("age"))
    value = F.to_json(F.struct("name", "address", "gender", "age"), {"ignoreNullFields": "false"})
    return out.select("*", key_partition("name", partitions).alias("partition"), value.alias("value"))


def load_items(lines: DataFrame, partitions: int = 6) -> DataFrame:
    """Accepted item lines as keyed listing records (key: item name, JSON value)."""
    d = keep_rows(_parsed(lines, "items"), F.col("reason").isNull())
    f = [F.get(F.col("_f"), i) for i in range(4)]
    out = d.select("file_name", "line_no", f[0].alias("item_name"), f[1].alias("address"),
                   f[2].alias("type"), F.col("_n").alias("price"))
    value = F.to_json(F.struct(F.col("item_name").alias("itemName"), "address", "type", "price"),
                      {"ignoreNullFields": "false"})
    return out.select("*", key_partition("item_name", partitions).alias("partition"),
                      value.alias("value"))


def rejects(lines: DataFrame) -> DataFrame:
    """Every landing line of a known kind that its loader does not load.

    All kinds are parsed in one pass over the lines, with one de-duplication.
    """
    d = _lines(lines, KINDS)
    reason = None
    for kind in KINDS:
        checks, _, _ = _checks(kind)
        r = _reason(F.col("_blank"), F.col("_f"), checks)
        reason = (F.when(F.col("kind") == kind, r) if reason is None
                  else reason.when(F.col("kind") == kind, r))
    return (keep_rows(d.withColumn("reason", reason), F.col("reason").isNotNull())
             .select("file_name", "line_no", "kind", "reason", "line"))
