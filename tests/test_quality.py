"""The combined quality report and the defaults rule."""

from __future__ import annotations

import datetime as dt
import os

from ledgerlens.operators import quality as Q
from ledgerlens.plans import quality as jobs
from ledgerlens.sources.tables import read_table


def test_report_is_the_union_of_the_checks(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.01")
    report = sorted(tuple(r) for r in jobs.validate_sales_tables(spark, sf, f"{scratch}/report").collect())
    tables = {t: read_table(spark, sf, t) for t in ("sellers", "customers", "products", "purchases", "purchase_feed")}
    parts = set()
    for check in (Q.null_violations, Q.key_violations, Q.orphan_rows, Q.check_violations, Q.type_violations):
        parts |= {tuple(r) for r in check(tables).collect()}
    assert report == sorted(parts)
    assert len({r[:3] for r in report}) == len(report)


def test_clean_tables_give_an_empty_report(spark):
    # made-up clean rows for the test
    sellers = spark.createDataFrame([(1, "Ana", "a@x", dt.date(2020, 1, 1), True)],
                                    "seller_id long, name string, email string, hired_on date, active boolean")
    assert Q.validate_sales_tables({"sellers": sellers}).count() == 0


def test_apply_defaults(spark):
    # made-up sellers for the test: one input without the flag, one with an explicit NULL
    without = spark.createDataFrame([(1, "Ana", "a@x", dt.date(2020, 1, 1)), (1, "Ana", "a@x", dt.date(2020, 1, 1))],
                                    "seller_id long, name string, email string, hired_on date")
    assert [r.active for r in Q.apply_defaults(without).collect()] == [True, True]
    explicit = spark.createDataFrame([(2, "Bia", "b@x", None, None)],
                                     "seller_id long, name string, email string, hired_on date, active boolean")
    assert [r.active for r in Q.apply_defaults(explicit).collect()] == [None]
