"""Small helpers the corpus operators share: reading tables, cutting lineage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyledger.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, name + ".parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later stages start from the stored rows, so a lost executor costs a few
    tasks and not the whole computation before them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
