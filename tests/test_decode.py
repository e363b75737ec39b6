"""Decoding of record values with the fixed schemas; the values are made up for the test."""

from keyledger.operators import decode

ORDER_VALUES = [
    ('{"userName":"a","itemName":"b","transactionDate":5,"quantity":2}', None, ("a", "b", 5, 2)),
    ('{"quantity": 2, "transactionDate": 5, "itemName": "b", "userName": "a"}', None, ("a", "b", 5, 2)),
    ('{"userName":"a","itemName":"b","transactionDate":"5","quantity":"2"}', None, ("a", "b", 5, 2)),
    ('{"userName":"a","itemName":"b","transactionDate":5}', None, ("a", "b", 5, 0)),
    ('{"userName":null,"transactionDate":null,"quantity":null}', None, (None, None, 0, 0)),
    ('{"userName":"a","itemName":"b","transactionDate":5,"quantity":2,"channel":"app"}', "bad_field", None),
    ('{"userName":"a","itemName":"b","transactionDate":5,"qua', "bad_json", None),
    ('{"userName":1,"itemName":"b","transactionDate":5,"quantity":2}', "bad_field", None),
    ('{"userName":"a","itemName":"b","transactionDate":5,"quantity":2.5}', "bad_field", None),
    ('{"userName":"a","itemName":"b","transactionDate":5,"quantity":"-2"}', "bad_field", None),
    ('{"userName":"a","itemName":"b","transactionDate":5,"quantity":3000000000}', "bad_field", None),
    ('{"userName":"a","itemName":"b","transactionDate":5,"quantity":true}', "bad_field", None),
    ('[1,2]', "bad_json", None),
    ('', "bad_json", None),
    ('{"userName":"a"} trailing', "bad_json", None),
    (None, "null_value", None),
]


def _records(spark, values):
    rows = [(b"k", v.encode() if v is not None else None, "orders", 0, i, None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp")


def test_order_values(spark):
    recs = _records(spark, [v for v, _, _ in ORDER_VALUES])
    d = {r.offset: r for r in decode.decode_orders_with_reason(recs).collect()}
    for i, (_, reason, fields) in enumerate(ORDER_VALUES):
        r = d[i]
        assert r._reason == reason, ORDER_VALUES[i]
        if fields is not None:
            got = (r.user_name, r.item_name, int(r.ts.timestamp() * 1000) if r.ts else None, r.quantity)
            assert got[0:2] == fields[0:2] and got[3] == fields[3]


def test_copies_count_once_and_rejects_partition_the_records(spark):
    values = [v for v, _, _ in ORDER_VALUES]
    recs = _records(spark, values)
    recs = recs.unionByName(recs)
    ok = decode.decode_orders(recs).count()
    bad = decode.order_rejects(recs).count()
    assert ok + bad == len(values)
    assert bad == sum(1 for _, r, _ in ORDER_VALUES if r)


def test_orders_laid_out_by_a_column_are_the_same(spark):
    """With copies, with other orders under the same offset, and without a name."""
    values = [v for v, _, _ in ORDER_VALUES]
    recs = _records(spark, values).unionByName(_records(spark, values)).unionByName(_records(spark, values[::-1]))
    want = decode.decode_orders(recs)
    for near in ("user_name", "item_name"):
        got = decode.decode_orders(recs, near=near).drop("hour")
        assert got.count() > 5 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_user_tombstone_kept_and_bad_values_dropped(spark):
    values = ['{"name":"u","address":"X ","gender":"Male","age":"41"}', None,
              '{"name":"u","address":null,"gender":null}', '{"name":"u","age":-3}',
              '{"name":"u","age":"x"}', '{"name":"u","nick":"n"}']
    rows = [(b"u", v.encode() if v else None, "users", 0, i, None) for i, v in enumerate(values)]
    recs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp")
    got = {r.offset: r for r in decode.decode_users(recs).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert (got[0].address, got[0].gender, got[0].age, got[0].deleted) == ("X ", "Male", 41, False)
    assert got[1].deleted and got[1].name is None and got[1].age is None
    assert got[2].age == 0 and got[2].address is None
    assert got[3].age == -3


def test_item_price_must_be_a_number(spark):
    values = ['{"itemName":"i","price":12}', '{"itemName":"i","price":12.5}', '{"itemName":"i","price":"12"}',
              '{"itemName":"i"}', '{"itemName":"i","price":1e3}']
    rows = [(b"i", v.encode(), "items", 0, i, None) for i, v in enumerate(values)]
    recs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp")
    got = {r.offset: r.price for r in decode.decode_items(recs).collect()}
    assert got == {0: 12.0, 1: 12.5, 3: 0.0, 4: 1000.0}
