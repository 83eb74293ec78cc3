"""Deal documents into shards of nearly equal bytes by a histogram sort.

Every document gets a sort key: 40 bits of its text's hash, then 23 bits of its
id's hash. Equal texts are thus neighbours. Splitters are found by counting the
exact bytes below candidate keys over all partitions, and candidates are refined
only where a splitter is still outside its tolerance. Rows then move once.
Coarse candidates lie between texts, so equal texts part only where one group of
them is too large to stay together.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import job_folder

KEY_BITS = 63
TEXT_BITS = 40
#: Share of an equal part by which a splitter may miss its target to keep equal texts together.
TOGETHER = 0.01
#: Bits of the key that tell candidates apart, round by round.
ROUNDS = (12, 24, TEXT_BITS, 52, KEY_BITS)


def _key(text: Column, doc_id: Column) -> Column:
    low = KEY_BITS - TEXT_BITS
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    return F.shiftleft(high, low) + F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("within")), 64 - low)


def find_splitters(keyed: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int]]:
    """``parts - 1`` pairs of (first key above the splitter, rows below it).

    ``keyed`` has ``key`` and ``size``. A splitter is accepted once the bytes below it
    are within ``tolerance`` of an equal part's bytes from its target, or within
    ``TOGETHER`` once only a group of equal texts is left to divide; the last round takes
    the nearest key there is.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / parts for i in range(1, parts)]
    found: dict[int, tuple[int, int]] = {}
    # Where each open splitter lies: the prefix of its candidate range, and the bytes and rows below that range.
    open_at = {i: (0, 0, 0) for i in range(len(targets))}
    before = 0
    for bits in ROUNDS:
        if not open_at or not total:
            break
        parent = F.shiftright("key", KEY_BITS - before)
        prefixes = {p for p, _, _ in open_at.values()}
        inside = keyed.where(parent.isin(*prefixes)) if before else keyed
        counted = inside.groupBy(F.shiftright("key", KEY_BITS - bits).alias("cell")).agg(F.sum("size"), F.count("*")).collect()
        cells: dict[int, list] = {}
        for cell in sorted(counted):
            cells.setdefault(cell[0] >> (bits - before), []).append(cell)
        sums = {p: (list(accumulate((c[1] for c in own), initial=0)), list(accumulate((c[2] for c in own), initial=0))) for p, own in cells.items()}
        still = {}
        allowed = (max(tolerance, TOGETHER) if bits == TEXT_BITS else tolerance) * total / parts
        for i, (prefix, bytes_below, rows_below) in open_at.items():
            own, (sizes, rows) = cells[prefix], sums[prefix]
            at = min(max(bisect_right(sizes, targets[i] - bytes_below) - 1, 0), len(own) - 1)
            near = min((at, at + 1), key=lambda j: abs(bytes_below + sizes[j] - targets[i]))
            if abs(bytes_below + sizes[near] - targets[i]) <= allowed or bits == KEY_BITS:
                edge = own[near][0] if near < len(own) else own[-1][0] + 1
                found[i] = (edge << (KEY_BITS - bits), rows_below + rows[near])
            else:
                still[i] = (own[at][0], bytes_below + sizes[at], rows_below + rows[at])
        open_at, before = still, bits
    return [found.get(i, (0, 0)) for i in range(len(targets))]


def _by_key(edges: list[int], values: list[tuple[int, int, int]]) -> Column:
    """The value of the range that ``key`` falls in, as a balanced tree of comparisons."""
    if len(values) == 1:
        shard, part, offset = values[0]
        return F.struct(F.lit(shard).alias("shard"), F.lit(part).alias("part"), F.lit(offset).cast("long").alias("offset"))
    half = len(values) // 2
    return F.when(F.col("key") < F.lit(edges[half - 1]), _by_key(edges[:half - 1], values[:half])).otherwise(_by_key(edges[half:], values[half:]))


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.001, part_rows: int = 20_000,
                    most_parts: int = 64, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... in each shard) for every row.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty. Each
    shard is sorted and numbered in up to ``most_parts`` parts of about ``part_rows``
    rows, whose first slots the histogram already gives. Repeated rows are kept and
    get slots of their own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    table = job_folder(spark, "shard_keys")
    docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(whole) + 1).cast("long").alias("size"),
                F.crc32(whole).alias("text_crc32"), _key(whole, F.col(doc_id)).alias("key")).write.parquet(table)
    keyed = spark.read.parquet(table)
    parts = min(most_parts, 1 + keyed.count() // (shards * part_rows))
    splitters = [(0, 0), *find_splitters(keyed.select("key", "size"), shards * parts, tolerance)]
    values = [(i // parts, i, rows - splitters[i - i % parts][1]) for i, (_, rows) in enumerate(splitters)]
    placed = keyed.withColumn("at", _by_key([edge for edge, _ in splitters[1:]], values)).select("*", "at.*")
    order = Window.partitionBy("part").orderBy("key", "doc_id")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.row_number().over(order) - 1).alias("slot"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
