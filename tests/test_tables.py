"""Typed reads and writes, bucketed layout, catalog comments, SQL and the clean load."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerlens.plans.load import load_sales_tables
from ledgerlens.sources.schemas import PURCHASES, SALES_TABLES
from ledgerlens.sources.tables import read_table, run_sql


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_read_table_declared_schema(spark, sf, scratch):
    df = read_table(spark, sf, "purchases")
    assert df.schema == PURCHASES
    assert df.count() == spark.read.parquet(f"{sf}/purchases.parquet").count()
    path = tempfile.mkdtemp(dir=scratch)
    spark.read.parquet(f"{sf}/purchases.parquet").drop("status").write.mode("overwrite").parquet(
        f"{path}/purchases.parquet")
    with pytest.raises(ValueError, match="status"):
        read_table(spark, path, "purchases")


def test_run_sql_binds_parameters(spark, sf):
    tables = {t: read_table(spark, sf, t) for t in SALES_TABLES}
    got = run_sql(spark, "SELECT count(*) AS n FROM purchases WHERE purchased_at >= :since",
                  {"since": dt.datetime(2024, 12, 1)}, tables).first().n
    exp = tables["purchases"].where("purchased_at >= timestamp_ntz'2024-12-01 00:00:00'").count()
    assert got == exp


def _fixture(spark):
    # made-up rows for the test, one or two faults each
    sellers = spark.createDataFrame(
        [(1, "Ana", "ana@x", dt.date(2020, 1, 1)), (2, "Bruno", "ana@x", dt.date(2020, 1, 1)),
         (3, None, "c@x", dt.date(2020, 1, 1))],
        "seller_id long, name string, email string, hired_on date")
    customers = spark.createDataFrame(
        [(10, "Carla", "c1@x", None, dt.date(2021, 1, 1), 1, 30, "South"),
         (11, "Edu", "c2@x", "1" * 21, dt.date(2021, 1, 1), 1, 30, "South"),
         (12, "Gil", "c3@x", None, dt.date(2021, 1, 1), 3, 30, "North"),
         (13, "Iris", "c4@x", None, dt.date(2021, 1, 1), None, 30, "North")],
        "customer_id long, name string, email string, phone string, registered_on date, seller_id long, "
        "age int, region string")
    products = spark.createDataFrame(
        [(100, "Cable", None, Decimal("5.00"), 3, dt.date(2020, 1, 1), "A"),
         (101, "Hub", None, Decimal("0.00"), 3, dt.date(2020, 1, 1), "A")],
        "product_id long, name string, description string, unit_price decimal(10,2), stock int, "
        "registered_on date, category string")
    ts = dt.datetime(2024, 1, 1, 10)
    purchases = spark.createDataFrame(
        [(1000, 10, 100, 1, 1, Decimal("5.00"), ts, "ok", "card"),
         (1000, 10, 100, 1, 1, Decimal("5.00"), ts, "ok", "card"),
         (1001, 10, 100, 1, 1, Decimal("5.00"), ts, "ok", "card"),
         (1001, 10, 100, 1, 2, Decimal("9.00"), ts, "ok", "card"),
         (1002, 11, 100, 1, 1, Decimal("5.00"), ts, "ok", "card"),
         (1003, 13, 101, None, 1, Decimal("5.00"), ts, "ok", "card"),
         (1004, 13, 100, None, 0, Decimal("5.00"), ts, None, None)],
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PURCHASES.fields))
    return {"sellers": sellers, "customers": customers, "products": products, "purchases": purchases}


def test_load_sales_tables_counts_and_rules(spark, scratch):
    out = tempfile.mkdtemp(dir=scratch)
    counts = {r.table_name: tuple(r)[1:] for r in load_sales_tables(spark, _fixture(spark), out).collect()}
    # read, written, quarantined, repeated
    assert counts["sellers"] == (3, 1, 2, 0)
    assert counts["customers"] == (4, 2, 2, 0)
    assert counts["products"] == (2, 1, 1, 0)
    assert counts["purchases"] == (7, 1, 5, 1)
    q = {(r.purchase_id, tuple(sorted(r.rules))) for r in spark.read.parquet(f"{out}/quarantine/purchases").collect()}
    assert (1001, ("primary_key(purchase_id)",)) in q
    assert (1002, ("foreign_key(customer_id)",)) in q
    assert (1003, ("foreign_key(product_id)",)) in q
    assert (1004, ("check(quantity > 0)",)) in q
    sellers = spark.read.parquet(f"{out}/sellers").collect()
    assert [(r.seller_id, r.active) for r in sellers] == [(1, True)]
    again = {r.table_name: tuple(r)[1:] for r in load_sales_tables(spark, _fixture(spark), out).collect()}
    assert again == counts
    assert spark.read.parquet(f"{out}/purchases").count() == 1


@pytest.mark.parametrize("ranges", [1, 3, 17])
def test_split_read_returns_the_same_rows(spark, sf, ranges):
    whole = sorted(map(tuple, read_table(spark, sf, "purchases").collect()), key=repr)
    split = read_table(spark, sf, "purchases", split_column="purchase_id", num_partitions=ranges)
    assert split.rdd.getNumPartitions() <= ranges
    assert sorted(map(tuple, split.collect()), key=repr) == whole
