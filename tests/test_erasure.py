"""Erasing deleted users from the users and orders topics, on records made up for the test."""

from keyledger.operators import changelog, decode
from keyledger.operators.erasure import erase_deleted_users
from keyledger.schemas import RECORD
from tests.shopdata import T0_MS, TopicWriter, order_json, user_json


def _topics(spark):
    users, orders = TopicWriter("users", 1), TopicWriter("orders", 1)
    users.send("Ann", user_json("Ann", "BJ", "female", 30), T0_MS)       # 0: goes
    users.send("Bob", user_json("Bob", "SH", "male", 40), T0_MS)         # 1
    users.send("Ann", "{broken", T0_MS)                                  # 2: goes, though undecodable
    users.send("Ann", None, T0_MS)                                       # 3: an earlier delete, goes
    users.send("Ann", None, T0_MS)                                       # 4: the last delete stays
    users.copy_last()
    users.send("Bob", None, T0_MS)                                       # 5
    users.send("Bob", user_json("Bob", "SH", "male", 41), T0_MS)         # 6: created again
    users.send("ann", user_json("ann", "GZ", "female", 20), T0_MS)       # 7: another name
    users.send("Ann", "{broken", T0_MS)                                  # 8: after the delete, goes
    orders.send("Ann", order_json("Ann", "pen", T0_MS, 1), T0_MS)        # 0: goes
    orders.send("Ann", "{broken", T0_MS)                                 # 1: goes by its key
    orders.send("Bob", order_json("Ann", "pen", T0_MS, 1), T0_MS)        # 2: goes by its buyer
    orders.send("Bob", order_json("Bob", "pen", T0_MS, 1), T0_MS)        # 3
    orders.copy_last()
    orders.send("Bob", '{"userName":"Ann"', T0_MS)                       # 4: names nobody that can be read
    orders.send("Zed", order_json(None, "pen", T0_MS, 1), T0_MS)         # 5: no profile at all
    return spark.createDataFrame(users.rows, RECORD), spark.createDataFrame(orders.rows, RECORD)


def test_only_deleted_users_go(spark):
    users, orders = _topics(spark)
    kept_users, kept_orders = erase_deleted_users(users, orders)
    assert sorted(r.offset for r in kept_users.collect()) == [1, 4, 5, 6, 7]
    assert sorted(r.offset for r in kept_orders.collect()) == [3, 4, 5]
    assert kept_users.columns == kept_orders.columns == RECORD.fieldNames()


def test_profiles_stay_and_a_second_run_erases_nothing(spark):
    users, orders = _topics(spark)
    once = erase_deleted_users(users, orders)
    twice = erase_deleted_users(*once)
    for a, b in zip(once, twice):
        assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)
    before, after = (changelog.current_users(decode.decode_users(u)).collect() for u in (users, once[0]))
    assert sorted(before) == sorted(after)
