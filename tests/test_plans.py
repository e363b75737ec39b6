"""Plans of the order jobs: each record parsed once, and only small typed rows shuffled."""

import os
import re

import pytest

from keyledger.operators.restock import new_highs
from keyledger.plans import shop, words



@pytest.mark.parametrize("job", [shop.local_sales_by_gender, shop.sales_by_region_gender, shop.category_ranking])
def test_records_are_parsed_once_and_before_the_shuffle(spark, data_dir, job):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == len(re.findall(r"FileScan parquet", plan))
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert not re.search(r"\bvalue#", line)


def test_ranking_does_not_shuffle_the_windows(spark, data_dir):
    """The rows of the windows come last: nothing sorts or shuffles them."""
    plan = shop.category_ranking(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Generate posexplode(_ranks")
    assert "Window" in below and not re.search("Window|Sort|Exchange", above)


def test_orders_reach_their_windows_in_one_shuffle(spark, data_dir):
    plan = shop.hopping_item_sales(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("item_type#" in line or "_block#" in line for line in exchanges) == 1


def test_word_windows_are_written_as_they_come(spark, data_dir):
    """The rows of the windows, several for each second and word, are neither grouped nor shuffled."""
    plan = words.hopping_word_count(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Generate inline(")
    assert "Window" in below and not re.search("Window|Sort|Exchange|Aggregate", above)


@pytest.mark.parametrize("job, key", [(lambda *at: new_highs(shop.orders(*at, near="item_name"), "hour"), "item_name"),
                                      (shop.running_user_spend, "user_name")])
def test_running_sums_shuffle_the_orders_once(spark, data_dir, job, key):
    """Beyond that, only the totals of chunks are shuffled, which have no order's offset."""
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    rows = [line for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line and "item_key#" not in line and re.search(r"\boffset#", below)]
    assert rows and all(f"{key}#" in line and "unix_seconds(" in line for line in rows)
