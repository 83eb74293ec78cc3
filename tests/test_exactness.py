"""Cases where rounding, clocks or file layout once gave wrong results; all rows are made up here."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal
from ledgerlens.operators.knowledge import recall_at_k
from ledgerlens.plans.quality import apply_defaults


def purchase(i, amount, quantity, at=dt.datetime(2024, 3, 1), customer=1):
    return i, customer, 1, 1, quantity, Decimal(amount), at, "ok", "pix"


def test_sellers_without_active_get_the_default(spark, scratch):
    columns = "seller_id long, name string, email string, hired_on date"
    spark.createDataFrame([(1, "s", None, None)], columns).write.parquet(f"{scratch}/no_active/sellers.parquet")
    assert apply_defaults(spark, f"{scratch}/no_active").first().active is True


def test_recall_of_nothing_found_is_zero(spark):
    hits = spark.createDataFrame([(1, "ddl", "a")], "question_id long, kind string, item_id string")
    assert recall_at_k(hits, hits.where("false")) == 0.0
