"""Runnable streaming jobs over a folder of Parquet tables.

Each run reads everything available and stops (an ``availableNow`` trigger). Its
checkpoint lies in a fresh folder under the session's shared checkpoint folder, or in a
given one, from which a later run goes on.
"""

from __future__ import annotations

from ledgerlens.operators import feed as FD
from ledgerlens.session import job_folder
from ledgerlens.sources.tables import read_table, stream_source
from ledgerlens.streaming.feed_ingest import run_feed_stream
from ledgerlens.streaming.monthly_sales import run_monthly_sales_stream


def stream_monthly_sales(spark, tables_dir):
    """Monthly purchases and revenue kept by a restartable stream over the purchase files."""
    root = job_folder(spark, "stream_monthly_sales")
    return run_monthly_sales_stream(spark, stream_source(tables_dir, "purchases"), f"{root}/checkpoint",
                                    f"{root}/monthly_sales")


def stream_feed_ingest(spark, tables_dir, output: str | None = None):
    """The feed merge run as a stream; returns the purchases with every batch applied.

    Pass the same ``output`` again to go on where a run stopped.
    """
    purchases = read_table(spark, tables_dir, "purchases")
    after = FD.largest_purchase_id(purchases, read_table(spark, tables_dir, "purchase_feed"))
    return run_feed_stream(spark, stream_source(tables_dir, "purchase_feed"), purchases, output or job_folder(spark, "stream_feed_ingest"), after)
