"""Results do not depend on the session time zone."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.plans import landing, shop, topics, words


def _canon(df):
    cols = [F.unix_micros(c.name).alias(c.name) if isinstance(c.dataType, T.TimestampType) else F.col(c.name)
            for c in df.schema.fields]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_jobs_ignore_session_time_zone(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    jobs = [landing.load_order_files, shop.hourly_sales_by_region, topics.assign_event_time,
            words.windowed_word_count, shop.category_ranking_daily]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = {}
        for tz in ["UTC", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            got[tz] = [_canon(job(spark, root)) for job in jobs]
        assert got["UTC"] == got["America/Los_Angeles"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
