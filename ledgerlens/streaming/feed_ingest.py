"""The purchase-feed merge run continuously as feed files arrive.

Every micro-batch of feed records goes through the same rules as the batch merge, and the
purchases are current after each one. Progress lives in the stream's checkpoint; beside it lie

* ``purchases``          the current purchases, with the delivery each one came from
* ``ids``                the ids given to records that came without one
* ``quarantine/epoch=N`` rejected records of a batch with their rules

A batch reads and rewrites only the parts of ``purchases`` and ``ids`` that its own records
belong to. One replayed after a stop finds its ids already given and its deliveries already
applied, so nothing counts twice. Late records are applied whatever their purchase time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.purchases import distinct_purchases
from ledgerlens.operators import feed as FD
from ledgerlens.sources.parts import PartedTable, by_hash
from ledgerlens.sources.schemas import PURCHASE_FEED, PURCHASES

DELIVERY = [T.StructField("received_at", T.TimestampNTZType()), T.StructField("feed_offset", T.LongType())]
#: New purchases have the highest ids, so most batches touch the last part only.
IDS_PER_PART = 1_000_000
ID_PARTS = 64


def purchases_table(spark: SparkSession, state_dir: str) -> PartedTable:
    """The current purchases with the delivery each one came from; none for purchases that were there before."""
    part = F.floor(F.col("purchase_id") / IDS_PER_PART).cast("bigint")
    return PartedTable(spark, f"{state_dir}/purchases", T.StructType([*PURCHASES.fields, *DELIVERY]), part)


def given_ids(spark: SparkSession, state_dir: str) -> PartedTable:
    """The id of each distinct record that came without one."""
    fields = [T.StructField(name, T.StringType()) for name in FD.RECORD_FIELDS]
    schema = T.StructType([*fields, T.StructField("new_id", T.LongType())])
    return PartedTable(spark, f"{state_dir}/ids", schema, by_hash(ID_PARTS, *FD.RECORD_FIELDS), largest="new_id")


def latest_deliveries(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per purchase, from its latest delivery."""
    whole = F.struct(*FD.PURCHASE_COLUMNS, "received_at", "feed_offset")
    return (stored.unionByName(changes).groupBy("purchase_id").agg(F.max_by(whole, F.struct("received_at", "feed_offset")).alias("latest"))
            .select("latest.*"))


def start_purchases(purchases: DataFrame, state_dir: str) -> None:
    """Store the purchases that the feed will change, unless an earlier run did."""
    table = purchases_table(purchases.sparkSession, state_dir)
    if not table.exists():
        rows = distinct_purchases(purchases, *FD.PURCHASE_COLUMNS[1:])
        table.update(rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in DELIVERY}), lambda _, new: new)


def batch_ids(batch: DataFrame, state_dir: str, after: int) -> DataFrame:
    """``feed_offset`` and ``purchase_id`` of every record; new ids are stored before they are used."""
    ids = given_ids(batch.sparkSession, state_dir)
    missing = batch.where(F.col("purchase_id").isNull())
    records = (missing.groupBy(FD.record_key())
               .agg(F.min("received_at").alias("first_received"), F.min("feed_offset").alias("first_offset")))
    seen = ids.beside(missing).select(FD.record_key(), "new_id")
    fresh = records.join(seen, "record", "left_anti")
    numbered = FD.number_in_order(fresh, ["first_received", "first_offset"], (ids.largest_value() or after) + 1)
    ids.update(numbered.select("record.*", "new_id"), DataFrame.unionByName)
    known = ids.beside(missing).select(FD.record_key(), F.col("new_id").alias("given"))
    # Records with an id of their own match nothing here.
    keyed = batch.select("feed_offset", "purchase_id", F.when(F.col("purchase_id").isNull(), FD.record_key()).alias("record"))
    return keyed.join(known, "record", "left").select("feed_offset", F.coalesce("purchase_id", "given").alias("purchase_id"))


def apply_feed_batch(batch: DataFrame, epoch_id: int, state_dir: str, after: int) -> None:
    """Apply one micro-batch of feed records to the stored purchases; doing it again changes nothing."""
    spark = batch.sparkSession
    batch = batch.persist()
    parsed = FD.parsed_feed(batch, batch_ids(batch, state_dir, after)).persist()
    FD.quarantined(parsed).write.mode("overwrite").parquet(f"{state_dir}/quarantine/epoch={epoch_id}")
    purchases_table(spark, state_dir).update(FD.latest_accepted(parsed), latest_deliveries)
    parsed.unpersist()
    batch.unpersist()


def run_feed_stream(spark: SparkSession, source: str, purchases: DataFrame, state_dir: str, after: int,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every feed file available under ``source``, resuming from the checkpoint, and return the current purchases.

    ``source`` is a folder or a file pattern (see ``stream_source``). ``purchases`` and ``after``
    count when ``state_dir`` is new; later runs go on from what it holds.
    """
    start_purchases(purchases, state_dir)
    reader = spark.readStream.schema(PURCHASE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda df, epoch: apply_feed_batch(df, epoch, state_dir, after))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_purchases(spark, state_dir)


def current_purchases(spark: SparkSession, state_dir: str) -> DataFrame:
    """The purchases with every batch so far applied."""
    return purchases_table(spark, state_dir).read().select(*FD.PURCHASE_COLUMNS)
