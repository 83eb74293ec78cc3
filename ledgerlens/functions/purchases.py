"""Shared building blocks over the purchases fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task groups at once where there are too many for the session's usual number of tasks.
ROWS_PER_TASK = 1_000_000


def distinct_purchases(purchases: DataFrame, *columns: str, where: Column | None = None) -> DataFrame:
    """One row per purchase_id with only the named columns.

    Rows sharing a purchase_id are exact copies (a repeated append), so keeping
    any one of them is exact, and a row filter gives the same answer before or
    after the deduplication. ``where`` is therefore applied first, where it
    reaches the Parquet scan, and columns are pruned before the shuffle so it
    carries only what the caller needs. When purchases are stored bucketed by
    purchase_id, Spark reuses that layout and skips this shuffle.
    """
    cols = list(dict.fromkeys(["purchase_id", *columns]))
    if where is not None:
        purchases = purchases.where(where)
    return purchases.select(*cols).dropDuplicates(["purchase_id"])


def dealt(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """``rows``, about ``size`` of them, brought together by ``key`` in enough tasks that a task's memory doesn't grow with the table.

    Where the usual tasks are small enough, the rows stay as they are.
    """
    tasks = -(-size // ROWS_PER_TASK)
    return rows.repartition(tasks, *key) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


def known(*columns: str) -> Column:
    """All the named columns are non-NULL."""
    cond = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def month_of(ts: str | Column = "purchased_at") -> Column:
    """First day of the calendar month of a wall-clock timestamp, as a date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(col.cast("date"), "month")


def sales_aggs(amount: str = "amount") -> list[Column]:
    """The recurring pair: ``sales`` (purchases) and ``revenue`` (exact sum)."""
    return [F.count(F.lit(1)).alias("sales"), F.sum(amount).alias("revenue")]
