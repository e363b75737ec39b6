"""Decoding of JSON record values with the fixed shop schemas.

Values are parsed JVM-side into Spark's VARIANT type, so each field's JSON
type can be checked exactly: a name must be a string or null, a count an
integer (or a string of digits), a price a JSON number. A record whose value
is not a complete JSON object, carries a field outside its schema, or has a
field of another type is rejected with a reason instead of being dropped
silently. The checks are plain column expressions, so decoding fuses into
the scan's whole-stage code and never leaves the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.schemas import ITEM_FIELDS, ORDER_FIELDS, USER_FIELDS
from keyledger.sources.topics import RECORD_ID, utf8

_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_DIGITS = r"\A[0-9]+\z"
_END = uuid.uuid4().hex  # key of the object that follows a value; no value can know it
# Strict JSON only.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INT_MIN, _INT_MAX = -2147483648, 2147483647
_MAX_MILLIS = 9_223_372_036_854_775


def _probe(values: Column, spec: dict[str, str]) -> Column:
    """JSON type and reading of each field of a value parsed as a list of maps.

    A field's type is null when the field is absent and 'VOID' for a JSON
    null. ``obj`` holds when the text is one JSON object with distinct keys:
    then the closing object with the key ``_END`` comes second. ``extra`` holds when the text has a
    key outside ``spec``.
    """
    m = F.get(values, F.lit(0))
    keys = F.map_keys(m)
    parts = [(m.isNotNull() & (F.size(values) == 2)
              & F.get(values, F.lit(1))[_END].isNotNull()
              & (F.size(keys) == F.size(F.array_distinct(keys)))).alias("obj"),
             (F.size(F.array_except(keys, F.array(*[F.lit(k) for k in spec]))) > 0).alias("extra")]
    for name, kind in spec.items():
        v = m[name]
        t = F.schema_of_variant(v)
        parts.append(t.alias(f"t_{name}"))
        if kind == "double":
            parts.append(F.try_variant_get(v, "$", "double").alias(f"v_{name}"))
            continue
        text = F.try_variant_get(v, "$", "string")
        if kind != "string":  # read here once, as the checks below use it many times
            text = F.when(t == "STRING", F.when(text.rlike(_DIGITS), text.try_cast("bigint"))).when(
                t.isin(_INT_TYPES), F.try_variant_get(v, "$", "bigint"))
        parts.append(text.alias(f"v_{name}"))
    return F.struct(*parts)


def _field(p: Column, name: str, kind: str) -> tuple[Column, Column]:
    """(value, ok) of one field from its probe."""
    t, v = p[f"t_{name}"], p[f"v_{name}"]
    absent = t.isNull() | (t == "VOID")
    if kind == "string":
        return F.when(t == "STRING", v), absent | (t == "STRING")
    if kind in ("int", "long"):
        # Epoch milliseconds must fit a timestamp (microseconds in a long).
        low, high = (_INT_MIN, _INT_MAX) if kind == "int" else (-_MAX_MILLIS, _MAX_MILLIS)
        in_range = F.coalesce(v.between(low, high), F.lit(False))
        val = F.when(absent, F.lit(0)).when(in_range, v).try_cast("int" if kind == "int" else "bigint")
        return val, absent | in_range
    if kind == "double":
        is_num = t.isin(_INT_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
        is_num = is_num & (F.abs(v) < float("inf"))
        return F.when(absent, F.lit(0.0)).when(is_num, v), absent | is_num
    raise ValueError(kind)


def decode_json(df: DataFrame, spec: dict[str, str], value_col: str = "value") -> DataFrame:
    """Add ``_reason`` (null when accepted) and one column per JSON field.

    ``spec`` maps each allowed JSON field to 'string', 'int', 'long' or
    'double'. Reasons: 'null_value' for a tombstone, 'bad_json' when the
    value is not one complete JSON object (with distinct keys), 'bad_field'
    for a field outside the spec or of another type.

    The value is parsed once, by one streaming parse into a map from field
    name to VARIANT, which keeps each field's JSON type. The parse, the
    per-field probes and the result are separate projections; Catalyst
    keeps them apart because each is costly and read many times. Take rows
    with :func:`emit_rows` or :func:`keep_rows` rather than a filter, which
    the optimizer would push below these projections, copying the parse
    into the predicate.
    """
    # The value stands in an array before an object of one known key, which comes second
    # only if the value is one JSON value.
    txt = utf8(value_col)
    parsed = df.withColumn("_m", F.from_json(F.concat(F.lit("["), txt, F.lit(',{"%s":0}]' % _END)), "array<map<string,variant>>", _STRICT))
    probed = parsed.withColumn("_p", _probe(F.col("_m"), spec))
    p = F.col("_p")
    fields = {name: _field(p, name, kind) for name, kind in spec.items()}
    types_ok = F.lit(True)
    for _, ok in fields.values():
        types_ok = types_ok & ok
    reason = (F.when(F.col(value_col).isNull(), F.lit("null_value"))
               .when(~F.coalesce(p["obj"], F.lit(False)), F.lit("bad_json"))
               .when(p["extra"] | ~types_ok, F.lit("bad_field")))
    out = probed.select("*", reason.alias("_reason"),
                        *[val.alias(f"_f_{name}") for name, (val, _) in fields.items()])
    return out.drop("_m", "_p")


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` holds, as a generator rather than a filter.

    A filter on a generator's output is not pushed below the projections
    that compute ``cond``. The outer form keeps the optimizer from adding a
    filter of its own for rows that yield nothing.
    """
    kept = F.explode_outer(F.when(cond, F.array(F.lit(True)))).alias("_keep")
    return df.select("*", kept).where("_keep").drop("_keep")


def emit_rows(df: DataFrame, cond: Column, *cols: Column | str) -> DataFrame:
    """``cols`` of the rows where ``cond`` holds, all of them output of one generator.

    As :func:`keep_rows`, but later filters on ``cols`` stay above the
    projections that compute them as well.
    """
    row = F.struct(F.lit(True).alias("_keep"), *cols)
    return df.select(F.inline_outer(F.when(cond, F.array(row)))).where("_keep").drop("_keep")


ORDER_SPEC = dict(zip(ORDER_FIELDS, ["string", "string", "long", "int"]))
USER_SPEC = dict(zip(USER_FIELDS, ["string", "string", "string", "int"]))
ITEM_SPEC = dict(zip(ITEM_FIELDS, ["string", "string", "string", "double"]))


def decode_orders_with_reason(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every order record with its decoded fields and reject reason."""
    envelope = records.select("partition", "offset", "timestamp", "key", "value")
    d = decode_json(envelope.distinct() if dedupe else envelope, ORDER_SPEC)
    return d.select(
        "partition", "offset", F.col("timestamp").alias("record_ts"),
        utf8("key").alias("key_text"), utf8("value").alias("raw_value"), "_reason",
        F.col("_f_userName").alias("user_name"), F.col("_f_itemName").alias("item_name"),
        F.timestamp_millis(F.col("_f_transactionDate")).alias("ts"),
        F.col("_f_quantity").alias("quantity"))


def _taken(records: DataFrame, spec: dict[str, str], cond: Column, *cols: Column | str, dedupe: bool = True) -> DataFrame:
    """``cols`` of the decoded records where ``cond`` holds, copies removed when ``dedupe``.

    Records are decoded where they are read. Copies of a record are equal in
    every column, so a ``distinct`` over the typed columns removes them: it
    shuffles no raw value, and stays a hash aggregate with partial aggregation.
    """
    rows = emit_rows(decode_json(records, spec), cond, *cols)
    return rows.distinct() if dedupe else rows


def _order() -> list:
    """Fields of an order's value, when a record is accepted, and the columns it then has."""
    return [ORDER_SPEC, F.col("_reason").isNull(),
            "partition", "offset", F.col("timestamp").alias("record_ts"),
            F.col("_f_userName").alias("user_name"), F.col("_f_itemName").alias("item_name"),
            F.timestamp_millis(F.col("_f_transactionDate")).alias("ts"),
            F.col("_f_quantity").alias("quantity")]


def _user() -> list:
    """As :func:`_order`, for a users record."""
    deleted = F.col("value").isNull()
    return [USER_SPEC, deleted | F.col("_reason").isNull(),
            "partition", "offset", F.col("timestamp").alias("record_ts"),
            utf8("key").alias("name_key"),
            F.when(~deleted, F.col("_f_name")).alias("name"),
            F.when(~deleted, F.col("_f_address")).alias("address"),
            F.when(~deleted, F.col("_f_gender")).alias("gender"),
            F.when(~deleted, F.col("_f_age")).cast("int").alias("age"),
            deleted.alias("deleted")]


def _item() -> list:
    """As :func:`_order`, for an items record."""
    deleted = F.col("value").isNull()
    return [ITEM_SPEC, deleted | F.col("_reason").isNull(),
            "partition", "offset", F.col("timestamp").alias("record_ts"),
            utf8("key").alias("item_key"),
            F.when(~deleted, F.col("_f_itemName")).alias("item_name"),
            F.when(~deleted, F.col("_f_address")).alias("address"),
            F.when(~deleted, F.col("_f_type")).alias("type"),
            F.when(~deleted, F.col("_f_price")).cast("double").alias("price"),
            deleted.alias("deleted")]


def _reject() -> list[Column | str]:
    return ["partition", "offset", utf8("key").alias("key_text"), F.col("_reason").alias("reason"), utf8("value").alias("raw_value")]


def decode_orders(records: DataFrame, dedupe: bool = True, near: str | None = None) -> DataFrame:
    """Typed orders, one per accepted record (copies of a record count once).

    ``near`` names a column, such as the buyer. Orders that agree in it and in the
    hour of their time, which is added as ``hour``, are then in one task, sorted by
    time, partition and offset. One shuffle and sort does that and removes copies,
    which agree in every column and so are neighbours.
    """
    if near is None:
        return _taken(records, *_order(), dedupe=dedupe)
    hour = F.floor(F.unix_seconds("ts") / 3600)
    rows = _taken(records, *_order(), dedupe=False).repartition(near, hour).withColumn("hour", hour)
    if not dedupe:
        return rows
    order = [near, "hour", "ts", "partition", "offset"]
    copies = Window.partitionBy(*order, *(c for c in rows.columns if c not in order)).orderBy("offset")
    return rows.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")


def order_rejects(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Order records that cannot be decoded, with the first reason that applies."""
    return _taken(records, ORDER_SPEC, F.col("_reason").isNotNull(), *_reject(), dedupe=dedupe)


def decode_users(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Profile versions and deletes, one per kept users record.

    A tombstone is kept as ``deleted = true`` with null fields; undecodable
    values are left out (see :func:`profile_rejects`).
    """
    return _taken(records, *_user(), dedupe=dedupe)


def decode_items(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Listing versions and delistings, one per kept items record."""
    return _taken(records, *_item(), dedupe=dedupe)


def profile_rejects(records: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Non-tombstone records of a profile topic that cannot be decoded."""
    return _taken(records, spec, F.col("value").isNotNull() & F.col("_reason").isNotNull(), *_reject())


def decode_each(records: DataFrame, topic: str) -> DataFrame:
    """Every record of 'orders', 'users' or 'items', decoded once.

    Beside the record's name, the column called ``topic`` holds what the
    topic's decoder returns for it; ``reject`` says why others have none. A
    stream that decodes its records so does it in its own plan, which is built
    once, and its increments only tell the two apart.
    """
    spec, accepted, *cols = {"orders": _order, "users": _user, "items": _item}[topic]()
    row = F.struct(*RECORD_ID, F.when(accepted, F.struct(*cols)).alias(topic), F.when(~accepted, F.struct(*_reject())).alias("reject"))
    return decode_json(records, spec).select(F.inline(F.array(row)))


def decoded(rows: DataFrame, column: str) -> DataFrame:
    """The rows that a column of :func:`decode_each` holds."""
    return rows.filter(F.col(column).isNotNull()).select(f"{column}.*")
