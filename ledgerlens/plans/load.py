"""Loading the raw sales tables into typed, constraint-clean tables.

Tables load parents first (sellers, customers, products, purchases). For each
table, rows are grouped by their full content, so exact repeats collapse to
one row with a copy count; rows that share an id but differ are all set
aside. Every remaining row is checked against the required columns, the
value checks, the text lengths and the foreign keys, where a key must match
a row actually written to the parent table. Among the rows still clean, an
email shared by several rows stays with the smallest id.

Clean rows are written once; set-aside rows go to a quarantine table with
every rule they break. Each table is read back from its written copy before
its children are checked, so the lineage of the children stops there.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import quality as Q
from ledgerlens.session import job_folder
from ledgerlens.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SALES_TABLES, SCHEMAS, UNIQUE_COLUMNS
from ledgerlens.sources.tables import conform

COUNTS_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint, rows_repeated bigint"


def _rule_array(table: str) -> F.Column:
    rules = Q._null_rules(table) + Q._check_rules(table) + Q._length_rules(table)
    return F.array(*[F.when(broken, F.lit(label)) for label, broken, _ in rules]) if rules else F.array()


def load_table(raw: DataFrame, table: str, parents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Split one raw table into clean rows and quarantined rows.

    Returns ``clean`` (declared columns, one row per id), ``quarantine``
    (declared columns, ``copies`` and ``rules``), ``counts`` (one row) and
    ``rows``, the checked rows all three derive from. ``rows`` is persisted
    so the three outputs evaluate the checks once; unpersist it when done.
    """
    key = PRIMARY_KEYS[table]
    if table == "sellers":
        raw = Q.apply_defaults(raw)
    cols = [f.name for f in SCHEMAS[table].fields]
    rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy(key)))
    rules = F.array_union(
        F.array(F.when(F.col(key).isNull() | (F.col("variants") > 1), F.lit(f"primary_key({key})"))),
        _rule_array(table))
    rows = rows.withColumn("rules", rules)
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child != table or parent not in parents:
            continue
        ok = parents[parent].select(F.col(parent_key).alias(column)).distinct().withColumn(f"_has_{column}", F.lit(True))
        rows = (rows.join(ok, column, "left")
                .withColumn("rules", F.array_union("rules", F.array(
                    F.when(F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(),
                           F.lit(f"foreign_key({column})")))))
                .drop(f"_has_{column}"))
    rows = rows.withColumn("rules", F.filter("rules", lambda r: r.isNotNull()))
    for column in UNIQUE_COLUMNS.get(table, ()):
        # The smallest clean id per value keeps it: a grouped minimum joined
        # back, which combines map-side even when one value is very common.
        clean_now = F.size("rules") == 0
        owners = (rows.where(clean_now & F.col(column).isNotNull())
                  .groupBy(column).agg(F.min(key).alias("_owner")))
        rows = (rows.join(owners, column, "left")
                .withColumn("rules", F.when(clean_now & F.col("_owner").isNotNull() & (F.col(key) != F.col("_owner")),
                                            F.array(F.lit(f"unique({column})"))).otherwise(F.col("rules")))
                .drop("_owner"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    clean = rows.where(F.size("rules") == 0)
    quarantine = rows.where(F.size("rules") > 0)
    conflict = F.array_contains("rules", f"primary_key({key})")
    counts = rows.agg(
        F.sum("copies").alias("rows_read"),
        F.count_if(F.size("rules") == 0).alias("rows_written"),
        F.sum(F.when(F.size("rules") > 0, F.when(conflict, F.col("copies")).otherwise(1)).otherwise(0))
        .alias("rows_quarantined"),
        F.sum(F.when(conflict, 0).otherwise(F.col("copies") - 1)).alias("rows_repeated"))
    return {"rows": rows, "clean": clean.select(*cols), "quarantine": quarantine.select(*cols, "copies", "rules"),
            "counts": counts.select(F.lit(table).alias("table_name"), *[F.col(c).cast("bigint") for c in
                                                                        ("rows_read", "rows_written",
                                                                         "rows_quarantined", "rows_repeated")])}


def load_sales_tables(spark: SparkSession, raw: dict[str, DataFrame], output: str) -> DataFrame:
    """Load the four tables under ``output`` and return the per-table counts.

    Writes ``<output>/<table>`` (clean, typed), ``<output>/quarantine/<table>``
    and the counts (``<output>/load_report``); a rerun replaces them. Returns table_name, rows_read, rows_written,
    rows_quarantined, rows_repeated.
    """
    written: dict[str, DataFrame] = {}
    counts = []
    for table in SALES_TABLES:
        src = raw[table]
        if table == "sellers" and "active" not in src.columns:
            src = src.withColumn("active", F.lit(True))
        parts = load_table(conform(src, SCHEMAS[table], table), table, written)
        try:
            parts["clean"].write.mode("overwrite").parquet(f"{output}/{table}")
            parts["quarantine"].write.mode("overwrite").parquet(f"{output}/quarantine/{table}")
            parts["counts"].write.mode("overwrite").parquet(f"{output}/load_counts/table={table}")
        finally:
            parts["rows"].unpersist()
        written[table] = spark.read.parquet(f"{output}/{table}")
        counts.append(spark.read.parquet(f"{output}/load_counts/table={table}"))
    report = reduce(lambda a, b: a.unionByName(b), counts)
    report.write.mode("overwrite").parquet(f"{output}/load_report")
    return spark.read.parquet(f"{output}/load_report")


def load_sales_tables_job(spark, tables_dir, output: str | None = None):
    """Load the sales tables of a folder into a new folder of clean tables."""
    raw = {t: spark.read.parquet(f"{tables_dir.rstrip('/')}/{t}.parquet") for t in SALES_TABLES}
    return load_sales_tables(spark, raw, output or job_folder(spark, "load_sales_tables"))
