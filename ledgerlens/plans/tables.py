"""Runnable table jobs: typed reads and writes, bucketed layout, comments, SQL."""

from __future__ import annotations

from ledgerlens.session import job_folder
from ledgerlens.sources import writes as W
from ledgerlens.sources.schemas import SALES_TABLES
from ledgerlens.sources.tables import read_table, run_sql, table_path

CATALOG_DATABASE = "sales"


def read_sales_table(spark, tables_dir):
    """Purchases in their declared schema, every stored row once per occurrence."""
    return read_table(spark, tables_dir, "purchases")


# A parameterised query over the registered sales tables: revenue per seller
# name since a given time.
SELLER_REVENUE_SINCE_SQL = """
SELECT s.name, count(*) AS sales, sum(p.amount) AS revenue
FROM (SELECT DISTINCT * FROM purchases) p JOIN sellers s ON p.seller_id = s.seller_id
WHERE p.purchased_at >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY s.name
"""


def run_sql_job(spark, tables_dir):
    """Run a parameterised SQL text against the four sales tables."""
    tables = {t: read_table(spark, tables_dir, t) for t in SALES_TABLES}
    return run_sql(spark, SELLER_REVENUE_SINCE_SQL, {"since": "2024-12-01 00:00:00"}, tables)


def write_typed_tables(spark, tables_dir, output: str | None = None):
    """Write the four sales tables with declared types; a table with over-long text fails whole."""
    root = output or job_folder(spark, "typed_tables")
    tables = {t: spark.read.parquet(table_path(tables_dir, t)) for t in SALES_TABLES}
    return W.write_typed_tables(tables, root)


def write_bucketed_purchases(spark, tables_dir, key: str = "customer_id", buckets: int = 64,
                             output: str | None = None):
    """Store purchases bucketed and sorted by a join key so joins on it need no shuffle."""
    path = output or f"{job_folder(spark, 'bucketed')}/purchases_by_{key}"
    return W.write_bucketed(read_table(spark, tables_dir, "purchases"), f"purchases_by_{key}", key, buckets, path)


def annotate_tables(spark, tables_dir):
    """Register the four tables in the catalog, attach their descriptions, and report them."""
    W.register_external(spark, CATALOG_DATABASE, {t: table_path(tables_dir, t) for t in SALES_TABLES})
    return W.annotate_tables(spark, CATALOG_DATABASE, read_table(spark, tables_dir, "catalog_columns"))
