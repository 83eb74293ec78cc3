"""Reading and writing the sales tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import job_folder
from ledgerlens.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_source(tables_dir: str, name: str) -> str:
    """A file-stream source path for one table.

    A table stored as a single file is given as a one-file pattern, since a
    file stream source reads folders or patterns; a folder is used as is.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Extra stored columns are dropped. A declared column missing from the input is
    an error rather than a silent NULL column. Casts to the type a column already
    has are no-ops, so filters and column pruning still reach the scan.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{table}: declared columns missing from the source: {missing}")
    by_name = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if by_name[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, source: str, name: str, *,
               schema: T.StructType | None = None,
               split_column: str | None = None,
               lower_bound: int | None = None,
               upper_bound: int | None = None,
               num_partitions: int | None = None,
               jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Read one table into its declared schema.

    ``source`` is either a folder of Parquet tables (``<source>/<name>.parquet``)
    or a JDBC URL. The read can be split into ``num_partitions`` ranges of the
    numeric ``split_column``: for JDBC every range is one query and one task
    (rows outside the bounds go to the first and last range), for Parquet the
    rows are range-partitioned on the column after the scan. Either way the
    union of the ranges is the whole table.
    """
    schema = schema or SCHEMAS[name]
    if source.startswith("jdbc:"):
        props = dict(jdbc_properties or {})
        if split_column is not None:
            if lower_bound is None or upper_bound is None or not num_partitions:
                raise ValueError("a split read needs lower_bound, upper_bound and num_partitions")
            df = spark.read.jdbc(source, name, column=split_column, lowerBound=lower_bound,
                                 upperBound=upper_bound, numPartitions=num_partitions,
                                 properties=props)
        else:
            df = spark.read.jdbc(source, name, properties=props)
    else:
        df = spark.read.parquet(table_path(source, name))
        if split_column is not None and num_partitions:
            df = df.repartitionByRange(num_partitions, split_column)
    return conform(df, schema, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, so that nothing before it runs again."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_tables(spark: SparkSession, source: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Several tables of one source, keyed by name."""
    return {name: read_table(spark, source, name) for name in names}


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register DataFrames as temporary views under their table names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, sql: str, args: dict | None = None,
            tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run Spark SQL with optional named parameters (``:name`` markers).

    ``tables`` are registered as temporary views first, so the text can name the
    sales tables directly. Parameters are bound by Spark, never pasted into the text.
    """
    if tables:
        register_tables(spark, tables)
    return spark.sql(sql, args=args) if args else spark.sql(sql)
