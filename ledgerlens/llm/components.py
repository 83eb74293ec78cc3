"""Connected components of a link table, found by Spark in rounds of star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import saved


def components(links: DataFrame, most_rounds: int = 50) -> DataFrame:
    """``id`` and ``root`` (the smallest id it can reach) for every id in ``links`` (``a``, ``b``).

    Each round first hangs an id's larger neighbours on its smallest one, then the id
    and its smaller neighbours likewise, which never parts a component. No round
    holds more links than the one before it.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    for _ in range(most_rounds):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        hung = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(least)
        links = saved(hung.where("a != b").distinct(), "links")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = state
    raise RuntimeError(f"links did not settle in {most_rounds} rounds")
