"""Declared schemas of the sales database and of the knowledge tables.

Each schema is the column order and the Spark type a job may rely on. Text
lengths of the sales schema are kept apart because Spark's ``string`` carries
no length; the quality checks enforce them instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

SELLERS = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("hired_on", T.DateType()),
    T.StructField("active", T.BooleanType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("registered_on", T.DateType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("region", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("stock", T.IntegerType()),
    T.StructField("registered_on", T.DateType()),
    T.StructField("category", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("purchased_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
])

# Raw purchase records as delivered in files: every business field is text.
PURCHASE_FEED = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("purchase_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("purchased_at", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
])

CATALOG_COLUMNS = T.StructType([
    T.StructField("table_schema", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("ordinal_position", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("is_nullable", T.StringType()),
    T.StructField("column_default", T.StringType()),
    T.StructField("character_maximum_length", T.IntegerType()),
    T.StructField("numeric_precision", T.IntegerType()),
    T.StructField("numeric_scale", T.IntegerType()),
    T.StructField("column_comment", T.StringType()),
])

DDL_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

EXAMPLES = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("sql", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("asked_at", T.TimestampNTZType()),
])

KNOWLEDGE = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("stored_at", T.TimestampNTZType()),
])

TRAINED_STORE = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("stored_at", T.TimestampNTZType()),
])

REFERENCE_QUESTIONS = T.StructType([
    T.StructField("reference_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("expected_sql", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sellers": SELLERS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "purchase_feed": PURCHASE_FEED,
    "catalog_columns": CATALOG_COLUMNS,
    "ddl_docs": DDL_DOCS,
    "examples": EXAMPLES,
    "questions": QUESTIONS,
    "knowledge": KNOWLEDGE,
    "trained_store": TRAINED_STORE,
    "reference_questions": REFERENCE_QUESTIONS,
}

# The four sales tables in load order (parents before children).
SALES_TABLES = ("sellers", "customers", "products", "purchases")

# Primary key of each sales table.
PRIMARY_KEYS = {
    "sellers": "seller_id",
    "customers": "customer_id",
    "products": "product_id",
    "purchases": "purchase_id",
}

# Declared maximum text lengths, in characters.
TEXT_LENGTHS = {
    "sellers": {"name": 100, "email": 100},
    "customers": {"name": 100, "email": 100, "phone": 20},
    "products": {"name": 100},
}

# Columns declared NOT NULL (besides the primary keys).
REQUIRED_COLUMNS = {
    "sellers": ("name", "email", "hired_on"),
    "customers": ("name", "email", "registered_on"),
    "products": ("name", "unit_price", "stock", "registered_on"),
    "purchases": ("quantity", "amount", "purchased_at"),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("customers", "seller_id", "sellers", "seller_id"),
    ("purchases", "customer_id", "customers", "customer_id"),
    ("purchases", "product_id", "products", "product_id"),
    ("purchases", "seller_id", "sellers", "seller_id"),
)

# Unique columns besides the primary keys.
UNIQUE_COLUMNS = {"sellers": ("email",), "customers": ("email",)}
