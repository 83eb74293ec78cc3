"""Column catalogs: the database's listing, and Spark's own catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_LISTING = "table_schema string, table_name string, column_name string, position int, " \
                  "data_type string, nullable boolean, comment string"


def list_catalog_columns(catalog_columns: DataFrame, schema: str = "public") -> DataFrame:
    """Every column of every table in one schema, as the catalog reports it.

    The schema is matched exactly. Names are copied as stored and position gaps
    left by dropped columns are kept.
    """
    return (catalog_columns.where(F.col("table_schema") == F.lit(schema))
            .select("table_schema", "table_name", "column_name",
                    F.col("ordinal_position").cast("int").alias("position"), "data_type",
                    F.when(F.col("is_nullable") == "YES", True).when(F.col("is_nullable") == "NO", False)
                    .alias("nullable"),
                    F.col("column_comment").alias("comment")))


def spark_catalog_columns(spark: SparkSession, database: str, tables: Iterable[str] | None = None) -> DataFrame:
    """The same listing built from Spark's catalog for one database, or for some of its ``tables``.

    Spark has no information_schema; this reads table and column metadata on
    the driver, which holds only the catalog, never table rows.
    """
    rows = []
    for table in spark.catalog.listTables(database):
        if table.tableType == "TEMPORARY" or tables is not None and table.name not in tables:
            continue
        for pos, col in enumerate(spark.catalog.listColumns(f"{database}.{table.name}"), start=1):
            rows.append((database, table.name, col.name, pos, col.dataType, col.nullable, col.description))
    return spark.createDataFrame(rows, CATALOG_LISTING)


def as_catalog_columns(listing: DataFrame) -> DataFrame:
    """A column listing under the names of the ``catalog_columns`` table, as schema documents are made from it."""
    return listing.select("table_schema", "table_name", "column_name", F.col("position").alias("ordinal_position"),
                          "data_type", F.when(F.col("nullable"), "YES").otherwise("NO").alias("is_nullable"),
                          F.col("comment").alias("column_comment"))
