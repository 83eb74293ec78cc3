"""Monthly sales kept current while purchases arrive as files.

Structured Streaming keeps two pieces of checkpointed state: the purchase ids
already counted (so a copy arriving in any later batch counts once) and the
running totals per month. Nothing is dropped for lateness: a purchase from an
old month updates that month whenever it arrives. After every micro-batch
the complete table of months is rewritten, so a restart from the checkpoint
ends with the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.purchases import month_of
from ledgerlens.sources.schemas import PURCHASES

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def monthly_totals(purchases: DataFrame) -> DataFrame:
    """The streaming plan: deduplicate by purchase id, then total per month."""
    return (purchases.dropDuplicates(["purchase_id"])
            .groupBy(month_of("purchased_at").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("sales"),
                 F.sum("amount").cast("decimal(20,2)").alias("revenue")))


def run_monthly_sales_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every purchase file available under ``source`` and return the totals.

    ``source`` is a folder or a file pattern (see ``stream_source``).

    The id state grows with the number of distinct purchases, so it lives in
    the RocksDB state store (on executor disk, sharded by id) unless the
    session already chose a provider. The choice is made for this query only:
    a streaming query keeps the configuration it started with, and its
    checkpoint records the provider for restarts.
    """
    reader = spark.readStream.schema(PURCHASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = monthly_totals(reader.parquet(source))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    chosen = spark.conf.get(PROVIDER_CONF, None)
    if chosen is None:
        spark.conf.set(PROVIDER_CONF, ROCKSDB)
    try:
        query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        if chosen is None:
            spark.conf.unset(PROVIDER_CONF)
    query.awaitTermination()
    return spark.read.parquet(output).select("month", "sales", "revenue").orderBy(F.desc("month"))
