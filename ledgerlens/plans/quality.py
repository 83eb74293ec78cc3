"""Runnable data-quality jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality as Q
from ledgerlens.session import job_folder
from ledgerlens.sources.schemas import SALES_TABLES
from ledgerlens.sources.tables import read_table, read_tables, table_path


def _tables(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir, names)


def null_violations(spark, tables_dir):
    return Q.null_violations(_tables(spark, tables_dir, SALES_TABLES))


def key_violations(spark, tables_dir):
    return Q.key_violations(_tables(spark, tables_dir, SALES_TABLES))


def orphan_rows(spark, tables_dir):
    return Q.orphan_rows(_tables(spark, tables_dir, SALES_TABLES))


def check_violations(spark, tables_dir):
    return Q.check_violations(_tables(spark, tables_dir, ("products", "purchases")))


def type_violations(spark, tables_dir):
    return Q.type_violations(_tables(spark, tables_dir, ("sellers", "customers", "products", "purchase_feed")))


def apply_defaults(spark, tables_dir):
    """Sellers with ``active`` filled in as declared where the stored table has no such column."""
    sellers = Q.apply_defaults(spark.read.parquet(table_path(tables_dir, "sellers")))
    return sellers.select("seller_id", "name", "email", "hired_on", "active")


def validate_sales_tables(spark, tables_dir, output: str | None = None):
    """Write the combined quality report as a Parquet table and return it, read back.

    Each table is read from storage once: its rows are kept (memory, then
    executor disk) while the row rules, key counts and foreign-key checks run,
    and released when the report is written. A lost executor's share is
    re-read from the source.
    """
    tables = {name: df.persist(StorageLevel.MEMORY_AND_DISK)
              for name, df in _tables(spark, tables_dir, SALES_TABLES + ("purchase_feed",)).items()}
    try:
        report = Q.validate_sales_tables(tables)
        output = output or f"{job_folder(spark, 'validate_sales_tables')}/report"
        report.write.mode("overwrite").parquet(output)
    finally:
        for df in tables.values():
            df.unpersist()
    return spark.read.parquet(output)
