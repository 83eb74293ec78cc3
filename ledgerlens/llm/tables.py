"""Intermediate tables in the shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import job_folder


#: Rows buffered by each writing task, in bytes; whole texts would otherwise fill an executor's memory.
ROW_GROUP = 16 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder, and read back."""
    return _written(df, job_folder(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_for_a_while(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``saved``, but the new folder is removed when the block ends; nothing read later may depend on it."""
    spark = df.sparkSession
    path = job_folder(spark, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a key of its own for every row, and that column's name, which ``df`` does not use.

    The rows are saved, so that later reads see the same keys.
    """
    key = "row_key"
    while key in {name.lower() for name in df.columns}:
        key += "_"
    return saved(df.withColumn(key, F.monotonically_increasing_id()), "numbered_rows"), key


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now, not at some later garbage collection.

    Some are still referred to by what the first collection frees, so a second one follows.
    """
    for pause in (0.5, 0):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(pause)
