"""Data-quality checks of the sales schema, run over whole tables.

A database enforces keys and checks row by row on insert; Parquet tables
enforce none, so each rule here is a scan that reports the rows breaking it.
All checks return the same shape, one row per violation:

    table_name, rule, row_key (the row's id as text), value (offending value as text)

so their reports union into one. Each table is read once for all of its
row-level rules: the failed rules of a row are gathered into an array and
exploded, instead of one filter per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.feed_text import FEED_VALUES, clean_prefix, type_error, with_cleaned
from ledgerlens.sources.schemas import (FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, TEXT_LENGTHS,
                                        UNIQUE_COLUMNS)

REPORT_COLUMNS = ("table_name", "rule", "row_key", "value")

# Declared value checks: table -> [(column, condition that must hold, as SQL)].
VALUE_CHECKS = {
    "products": (("unit_price", "unit_price > 0"), ("stock", "stock >= 0")),
    "purchases": (("quantity", "quantity > 0"), ("amount", "amount > 0")),
}


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key string, value string")


def row_rules(df: DataFrame, table: str, key: str, rules: list[tuple[str, Column, Column]]) -> DataFrame:
    """Report rows breaking any of ``rules`` in one scan.

    ``rules`` holds (label, broken condition, value to report). The result has
    one row per distinct (table, rule, row key), so repeated identical rows
    report once.
    """
    if not rules:
        return _empty(df)
    failed = F.array(*[F.when(broken, F.struct(F.lit(label).alias("rule"), value.cast("string").alias("value")))
                       for label, broken, value in rules])
    hits = (df.select(F.col(key).cast("string").alias("row_key"),
                      F.explode(F.filter(failed, lambda x: x.isNotNull())).alias("hit"))
            .select(F.lit(table).alias("table_name"), F.col("hit.rule").alias("rule"), "row_key",
                    F.col("hit.value").alias("value")))
    return hits.dropDuplicates(["table_name", "rule", "row_key"])


def _null_rules(table: str) -> list:
    return [(f"not_null({c})", F.col(c).isNull(), F.lit(None)) for c in REQUIRED_COLUMNS.get(table, ())]


def _check_rules(table: str) -> list:
    return [(f"check({cond})", F.col(c).isNotNull() & ~F.expr(cond), F.col(c))
            for c, cond in VALUE_CHECKS.get(table, ())]


def _length_rules(table: str) -> list:
    return [(f"length({c}, {n})", F.length(c) > n, F.col(c)) for c, n in TEXT_LENGTHS.get(table, {}).items()]


FEED_TYPED_COLUMNS = tuple(FEED_VALUES)


def _feed_type_rules() -> list:
    """Feed type rules; they read the cleaned text that ``with_cleaned`` adds."""
    return [(f"type({c})", type_error(c, clean_prefix(c)), F.col(c)) for c in FEED_TYPED_COLUMNS]


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every NULL in a column the sales schema declares required."""
    parts = [row_rules(tables[t], t, PRIMARY_KEYS[t], _null_rules(t)) for t in REQUIRED_COLUMNS if t in tables]
    return _union(parts, tables)


def check_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the declared value checks; a NULL value passes."""
    parts = [row_rules(tables[t], t, PRIMARY_KEYS[t], _check_rules(t)) for t in VALUE_CHECKS if t in tables]
    return _union(parts, tables)


def type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Text over its declared length, and feed fields that do not parse as their type."""
    parts = [row_rules(tables[t], t, PRIMARY_KEYS[t], _length_rules(t)) for t in TEXT_LENGTHS if t in tables]
    if "purchase_feed" in tables:
        parts.append(row_rules(with_cleaned(tables["purchase_feed"]), "purchase_feed", "feed_offset",
                               _feed_type_rules()))
    return _union(parts, tables)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a primary key (NULL or repeated id) or a unique email.

    Repeated ids are found with a grouped count, which combines map-side, so
    the shuffle carries one row per id and partition. Clashing emails are
    found the same way and joined back to the rows that hold them.
    """
    parts = []
    for table, key in PRIMARY_KEYS.items():
        if table not in tables:
            continue
        df = tables[table]
        label = f"primary_key({key})"
        repeated = (df.groupBy(key).count().where(F.col("count") > 1)
                    .select(F.lit(table).alias("table_name"), F.lit(label).alias("rule"),
                            F.col(key).cast("string").alias("row_key"), F.col(key).cast("string").alias("value")))
        nulls = (df.where(F.col(key).isNull())
                 .select(F.lit(table).alias("table_name"), F.lit(label).alias("rule"),
                         F.lit(None).cast("string").alias("row_key"), F.lit(None).cast("string").alias("value"))
                 .distinct())
        parts += [repeated.where(F.col("row_key").isNotNull()), nulls]
        for column in UNIQUE_COLUMNS.get(table, ()):
            clashing = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                        .where(F.col("count") > 1).select(column))
            rows = df.select(key, column).join(clashing, column, "left_semi")
            parts.append(rows.select(F.lit(table).alias("table_name"), F.lit(f"unique({column})").alias("rule"),
                                     F.col(key).cast("string").alias("row_key"),
                                     F.col(column).cast("string").alias("value"))
                         .dropDuplicates(["table_name", "rule", "row_key"]))
    return _union(parts, tables)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL foreign key matches no parent id.

    The child's distinct key values are anti-joined to the parent ids first,
    leaving only the missing keys; those are semi-joined back to the child
    rows. Adaptive execution broadcasts the short list of missing keys, so
    the child table is never shuffled on a possibly hot key.
    """
    parts = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        cdf = tables[child]
        keys = cdf.select(column).where(F.col(column).isNotNull()).distinct()
        parent_ids = tables[parent].select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
        missing = keys.join(parent_ids, column, "left_anti")
        rows = cdf.select(PRIMARY_KEYS[child], column).join(missing, column, "left_semi")
        parts.append(rows.select(F.lit(child).alias("table_name"), F.lit(f"foreign_key({column})").alias("rule"),
                                 F.col(PRIMARY_KEYS[child]).cast("string").alias("row_key"),
                                 F.col(column).cast("string").alias("value"))
                     .dropDuplicates(["table_name", "rule", "row_key"]))
    return _union(parts, tables)


def validate_sales_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The combined report of every check, each (table, rule, row key) once.

    Row-level rules (required, value checks, lengths, feed types) share one
    scan per table; key and foreign-key rules need their own aggregations.
    """
    parts = []
    for table, df in tables.items():
        if table == "purchase_feed":
            df = with_cleaned(df)
            rules = _feed_type_rules()
            key = "feed_offset"
        else:
            rules = _null_rules(table) + _check_rules(table) + _length_rules(table)
            key = PRIMARY_KEYS.get(table)
        if key and rules:
            parts.append(row_rules(df, table, key, rules))
    parts += [key_violations(tables), orphan_rows(tables)]
    return _union(parts, tables)


def _union(parts: list[DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    if not parts:
        return _empty(next(iter(tables.values())))
    return reduce(lambda a, b: a.unionByName(b), parts)


def apply_defaults(sellers: DataFrame) -> DataFrame:
    """Give sellers the declared default ``active = true`` when the column is absent.

    An explicit NULL in an existing column stays NULL, as with a database
    default, which applies only to omitted columns.
    """
    if "active" not in sellers.columns:
        sellers = sellers.withColumn("active", F.lit(True))
    return sellers.select("seller_id", "name", "email", "hired_on", F.col("active").cast("boolean"))


# ---------------------------------------------------------------------------
# DuckDB statements computing the same reports, used by the tests.
# ---------------------------------------------------------------------------

NULL_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'sellers' AS table_name, 'not_null(' || c || ')' AS rule, CAST(seller_id AS VARCHAR) AS row_key,
         CAST(NULL AS VARCHAR) AS value
  FROM (SELECT seller_id, unnest(['name', 'email', 'hired_on']) AS c,
               unnest([name IS NULL, email IS NULL, hired_on IS NULL]) AS bad FROM sellers) WHERE bad
  UNION ALL
  SELECT 'customers', 'not_null(' || c || ')', CAST(customer_id AS VARCHAR), NULL
  FROM (SELECT customer_id, unnest(['name', 'email', 'registered_on']) AS c,
               unnest([name IS NULL, email IS NULL, registered_on IS NULL]) AS bad FROM customers) WHERE bad
  UNION ALL
  SELECT 'products', 'not_null(' || c || ')', CAST(product_id AS VARCHAR), NULL
  FROM (SELECT product_id, unnest(['name', 'unit_price', 'stock', 'registered_on']) AS c,
               unnest([name IS NULL, unit_price IS NULL, stock IS NULL, registered_on IS NULL]) AS bad
        FROM products) WHERE bad
  UNION ALL
  SELECT 'purchases', 'not_null(' || c || ')', CAST(purchase_id AS VARCHAR), NULL
  FROM (SELECT purchase_id, unnest(['quantity', 'amount', 'purchased_at']) AS c,
               unnest([quantity IS NULL, amount IS NULL, purchased_at IS NULL]) AS bad FROM purchases) WHERE bad)
"""

CHECK_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'products' AS table_name, 'check(unit_price > 0)' AS rule, CAST(product_id AS VARCHAR) AS row_key,
         CAST(unit_price AS VARCHAR) AS value FROM products WHERE unit_price <= 0
  UNION ALL SELECT 'products', 'check(stock >= 0)', CAST(product_id AS VARCHAR), CAST(stock AS VARCHAR)
  FROM products WHERE stock < 0
  UNION ALL SELECT 'purchases', 'check(quantity > 0)', CAST(purchase_id AS VARCHAR), CAST(quantity AS VARCHAR)
  FROM purchases WHERE quantity <= 0
  UNION ALL SELECT 'purchases', 'check(amount > 0)', CAST(purchase_id AS VARCHAR), CAST(amount AS VARCHAR)
  FROM purchases WHERE amount <= 0)
"""

KEY_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'sellers' AS table_name, 'primary_key(seller_id)' AS rule, CAST(seller_id AS VARCHAR) AS row_key,
         CAST(seller_id AS VARCHAR) AS value FROM sellers GROUP BY seller_id HAVING count(*) > 1
  UNION ALL SELECT 'customers', 'primary_key(customer_id)', CAST(customer_id AS VARCHAR), CAST(customer_id AS VARCHAR)
  FROM customers GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'products', 'primary_key(product_id)', CAST(product_id AS VARCHAR), CAST(product_id AS VARCHAR)
  FROM products GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'purchases', 'primary_key(purchase_id)', CAST(purchase_id AS VARCHAR), CAST(purchase_id AS VARCHAR)
  FROM purchases GROUP BY purchase_id HAVING count(*) > 1
  UNION ALL SELECT 'sellers', 'unique(email)', CAST(seller_id AS VARCHAR), email FROM sellers
  WHERE email IN (SELECT email FROM sellers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'customers', 'unique(email)', CAST(customer_id AS VARCHAR), email FROM customers
  WHERE email IN (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1))
"""

ORPHAN_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, 'foreign_key(seller_id)' AS rule, CAST(customer_id AS VARCHAR) AS row_key,
         CAST(seller_id AS VARCHAR) AS value
  FROM customers WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers)
  UNION ALL SELECT 'purchases', 'foreign_key(customer_id)', CAST(purchase_id AS VARCHAR), CAST(customer_id AS VARCHAR)
  FROM purchases WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
  UNION ALL SELECT 'purchases', 'foreign_key(product_id)', CAST(purchase_id AS VARCHAR), CAST(product_id AS VARCHAR)
  FROM purchases WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'purchases', 'foreign_key(seller_id)', CAST(purchase_id AS VARCHAR), CAST(seller_id AS VARCHAR)
  FROM purchases WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers))
"""
