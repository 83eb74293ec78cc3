"""Near-duplicate documents by dart-throwing weighted MinHash.

A text is a weighted set of five-word shingles; the weight is how often a shingle
occurs. Darts fall on each unit of weight at exponentially distributed times that
depend on the shingle alone, each on one coordinate of the signature. The earliest
dart of a coordinate is its value, so two texts agree there with the probability of
their weighted Jaccard similarity. Only about ``k ln k`` darts are thrown per text,
whatever its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.tables import saved
from ledgerlens.llm.text_arrays import blocks, chained, mix, runs, slice_hashes, utf8, words

SHINGLE = 5
BANDS, ROWS = 36, 7
COORDINATES = BANDS * ROWS
#: Darts expected per text in the first throw; few coordinates then stay empty.
DARTS = COORDINATES * (np.log(COORDINATES) + 2)
#: Texts whose darts are thrown together; a short text takes as many darts as a long one.
TOGETHER = 256
#: Bytes of text hashed together; several arrays of eight bytes each go with every one.
BLOCK = 1 << 19
#: Members of a bucket that all members outside its main class are compared with directly.
LEADERS = 4
SKETCH = "struct<same:bigint,bands:array<bigint>,b0:bigint,b1:bigint,b2:bigint,b3:bigint>"
_STEP, _COORDINATE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every unit of weight: the n-th copy of a shingle is an element of its own.

    A text of one to four words is a single shingle.
    """
    starts, ends, text = words(data, offsets)
    word = slice_hashes(data, starts, ends)
    found, at = chained(word, text, SHINGLE)
    owner = text[at]
    short = np.flatnonzero(np.bincount(text, minlength=len(offsets) - 1) - 1 < SHINGLE - 1)
    inside = np.isin(text, short)
    if inside.any():
        few, first = np.unique(text[inside], return_index=True)
        place = np.arange(inside.sum()) - np.repeat(first, np.diff(np.append(first, inside.sum())))
        whole = np.add.reduceat(mix(word[inside] + place.astype(np.uint64)), first)
        found, owner = np.append(found, whole), np.append(owner, few)
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    if not len(found):
        return found, owner
    keyed = mix(found + mix(owner.astype(np.uint64)))
    order = np.argsort(keyed)
    run = np.append(True, keyed[order][1:] != keyed[order][:-1])
    start = np.flatnonzero(run)
    copy = np.empty(len(found), np.uint64)
    copy[order] = np.arange(len(found)) - np.repeat(start, np.diff(np.append(start, len(found))))
    return mix(found + copy * _STEP), owner


def signatures(units: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The earliest dart's time at each coordinate, for each text; infinite for a text without units."""
    earliest = np.full((texts, COORDINATES), np.inf)
    size = np.bincount(owner, minlength=texts)
    until = DARTS / np.maximum(size, 1)
    open_texts = size > 0
    while open_texts.any():
        mine = open_texts[owner]
        seed, text = units[mine], owner[mine]
        time = np.zeros(len(seed))
        thrown = 0
        while len(seed):
            # The throws of a round double in number once most units have no dart left.
            count = 1 if thrown < 4 else min(thrown, 256)
            dart = mix(seed[:, None] + np.arange(thrown + 1, thrown + count + 1, dtype=np.uint64) * _STEP)
            gap = -np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            gap[:, 0] += time
            times = np.cumsum(gap, axis=1)
            row, column = np.nonzero(times < until[text][:, None])
            coordinate = (mix(dart[row, column] ^ _COORDINATE) % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(earliest.reshape(-1), text[row] * COORDINATES + coordinate, times[row, column])
            time = times[:, -1]
            going = time < until[text]
            seed, text, time = seed[going], text[going], time[going]
            thrown += count
        open_texts &= np.isinf(earliest).any(axis=1)
        until[open_texts] *= 2
    return earliest


def _sketch(texts: pa.Array) -> pa.Array:
    same, bands, bits = [], [], []
    together = (run for first in range(0, len(texts), TOGETHER) for run in blocks(texts.slice(first, TOGETHER), BLOCK))
    for first, last, data, offsets in together:
        units, owner = shingles(data, offsets)
        total = np.zeros(last - first + 1, np.uint64)
        np.add.at(total, owner, mix(units + _STEP))
        value = mix(signatures(units, owner, last - first).view(np.uint64))
        rows = value.reshape(-1, BANDS, ROWS)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
        for i in range(ROWS):
            band = mix(band * _STEP + rows[:, :, i])
        same.append(total[:-1])
        bands.append(band.reshape(-1))
        packed = np.packbits(np.pad((value & np.uint64(1)).astype(np.uint8), ((0, 0), (0, 256 - COORDINATES))), axis=1)
        bits.append(packed.view(np.int64).reshape(-1, 4))
    same, bands = np.concatenate(same or [np.zeros(0, np.uint64)]), np.concatenate(bands or [np.zeros(0, np.uint64)])
    bits = np.concatenate(bits or [np.zeros((0, 4), np.int64)])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(bands) + 1, BANDS), pa.int32()), pa.array(bands.view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(same.view(np.int64)), lists, *(pa.array(np.ascontiguousarray(b)) for b in bits.T)],
                                      names=["same", "bands", "b0", "b1", "b2", "b3"])


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingles of each pair of texts."""
    alike = np.zeros(len(left))
    # Both texts of a pair are held at once, so pairs are compared in runs of a bounded size.
    for first, last in runs(utf8(left)[1] + utf8(right)[1], BLOCK):
        alike[first:last] = _similarity(left.slice(first, last - first), right.slice(first, last - first))
    return alike


def _similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    (units, owner), (others, other_owner) = (shingles(*utf8(texts)) for texts in (left, right))
    sizes = np.bincount(owner, minlength=len(left)) + np.bincount(other_owner, minlength=len(left))
    mine = mix(units + mix(owner.astype(np.uint64)))
    keyed = np.sort(np.concatenate([mine, mix(others + mix(other_owner.astype(np.uint64)))]))
    # Units of a text are distinct, so a key that occurs twice is in both texts.
    twice = keyed[1:][keyed[1:] == keyed[:-1]]
    shared = np.bincount(owner[np.isin(mine, twice)], minlength=len(left))
    return shared / np.maximum(sizes - shared, 1)


def _verified(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) of document ids whose texts are at least ``least`` alike."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.join(wanted, "id", "left_semi").dropDuplicates(["id"])
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a") \
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
    alike = F.arrow_udf(lambda left, right: pa.array(similarity(left, right)), "double")("left", "right")
    return both.select("a", "b", alike.alias("alike")).where(F.col("alike") >= least).select("a", "b")


def _units(texts: pa.Array) -> pa.Array:
    """The units of weight of each text."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last, data, offsets in blocks(texts, BLOCK):
        units, owner = shingles(data, offsets)
        found.append(units)
        sizes.append(np.bincount(owner, minlength=last - first))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(found).view(np.int64)))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def _mixed(buckets: DataFrame, roots: DataFrame, more_than: int) -> DataFrame:
    """``band``, ``id``, ``root`` and ``main`` (the largest class) for buckets of several classes and over ``more_than`` members."""
    named = buckets.join(roots, "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
    classes = named.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("classes"), F.sum("n").alias("n"))
    mixed = saved(classes.where((F.col("classes") > 1) & (F.col("n") > more_than)).select("band", "main"), "minhash_mixed")
    return named.join(mixed, "band")


def _possible_links(mixed: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Pairs (``a``, ``b``) of texts of different classes around one main class that may be ``least`` alike; no such pair is missing.

    Near copies share a core: the units that most texts around the main class hold. Two alike
    texts share ``least / (1 + least)`` of their joint size. What their parts of the core cannot
    supply must be rare units that both hold, so texts meet by their rarest units. Only texts
    that the core alone could link meet by size instead.
    """
    near = saved(mixed.select("main", "id", "root").distinct(), "minhash_near")
    texts = docs.join(near.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    texts = texts.select("id", F.arrow_udf(_units, "array<bigint>")("text").alias("units"))
    units = near.join(near.groupBy("main").agg(F.count("*").alias("around")), "main").join(texts, "id").select(
        "main", "id", "root", "around", F.size("units").alias("size"), F.explode("units").alias("unit"))
    units = units.withColumn("holders", F.count("*").over(Window.partitionBy("main", "unit")))
    of_text = Window.partitionBy("main", "id")
    in_core = F.col("holders") * 2 > F.col("around")
    units = units.withColumn("core", F.count_if(in_core).over(of_text)).withColumn("place", F.row_number().over(of_text.orderBy("holders", "unit")))
    # Rare units from this one on; the first that two texts share has all the others behind it.
    left = F.col("size") - F.col("core") - F.col("place") + 1
    rare = ~in_core & (F.col("holders") > 1) & (left >= least * F.col("size") - F.col("core") - 1e-6)
    units = saved(units.select("main", "id", "root", "size", "core", "unit", "place", left.alias("left"), rare.alias("rare"))
                  .where("rare or place = 1"), "minhash_units")

    def other(table: DataFrame, *keys: str) -> DataFrame:
        return table.select(*keys, *(F.col(c).alias(f"other_{c}") for c in ("id", "root", "size", "core", "left")))

    share = least / (1 + least)
    wanted = share * (F.col("size") + F.col("other_size")) - F.least("core", "other_core") - 1e-6
    apart = F.col("root") != F.col("other_root")
    by_unit = units.where("rare and root != main").join(other(units.where("rare"), "main", "unit"), ["main", "unit"]).where(
        apart & (F.least("left", "other_left") >= wanted))

    def step(size: Column) -> Column:
        return F.floor(F.log(size) * 20)

    one = units.where("place = 1")
    longest = F.col("core") / share - F.col("size") + 1e-3
    steps = F.sequence(step(least * F.col("size") - 1e-3), step(longest))
    by_size = one.where((F.col("root") != F.col("main")) & (longest >= least * F.col("size") - 1e-3)).withColumn("step", F.explode(steps)).join(
        other(one.withColumn("step", step(F.col("size"))), "main", "step"), ["main", "step"]).where(apart & (wanted <= 0))
    return _ordered(by_unit.select("id", "other_id").union(by_size.select("id", "other_id")))


def near_duplicates(docs: DataFrame, least: float = 0.8, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``class_id`` (the smallest id of its class) for every row of ``docs``.

    A class joins all texts linked by pairs of similarity ``least`` or more. Texts with
    equal shingles are one text from the start. In each band bucket, all members are compared with
    one, then those outside its main class with a few more, unless their signature bits already rule
    a link out. That settles small buckets and makes a large group of near copies one class. The
    members of other classes in larger buckets then meet everyone whose shingles allow a link.
    A null text counts as empty, and all texts without words form one class.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sketched = saved(docs.select("id", F.arrow_udf(_sketch, SKETCH)("text").alias("s")).select("id", "s.*"), "minhash_sketches")
    groups = sketched.groupBy("same").agg(F.min_by(F.struct("id", "bands", "b0", "b1", "b2", "b3"), "id").alias("first"))
    groups = saved(groups.select("same", "first.*"), "minhash_texts")
    members = groups.select("id", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = saved(members.join(leaders, "band"), "minhash_buckets")
    stars = buckets.where("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    links = saved(_verified(stars, docs, least), "minhash_links")
    roots = components(links)

    def met(links: DataFrame, roots: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        more = saved(_verified(pairs, docs, least), "minhash_links")
        if more.isEmpty():
            return links, roots
        links = links.union(more)
        return links, components(links)

    rest = _mixed(buckets, roots, 1).join(groups.select("id", "b0", "b1", "b2", "b3"), "id")
    place = F.row_number().over(Window.partitionBy("band").orderBy(F.col("root") != F.col("main"), "id"))
    leading = rest.withColumn("place", place).where(F.col("place") <= LEADERS)
    leading = leading.select("band", *(F.col(c).alias(f"other_{c}") for c in rest.columns if c not in ("band", "main")))
    differing = sum((F.bit_count(F.col(f"b{i}").bitwiseXOR(F.col(f"other_b{i}"))) for i in range(4)), F.lit(0))
    # Bits of unlike coordinates agree half the time; the margin is four standard deviations.
    likely = differing <= COORDINATES * ((1 - least) / 2 + 4 * np.sqrt((1 - least) / 2 / COORDINATES))
    pairs = rest.where("root != main").join(leading, "band").where((F.col("root") != F.col("other_root")) & likely)
    links, roots = met(links, roots, _ordered(pairs))
    # In a larger bucket, members outside the main class have not met all others yet.
    links, roots = met(links, roots, _possible_links(_mixed(buckets, roots, LEADERS), docs, least))
    classes = groups.select("same", "id").join(roots, "id", "left").select("same", F.coalesce("root", "id").alias("class_id"))
    return sketched.select(F.col("id").alias("doc_id"), "same").join(classes, "same").select("doc_id", "class_id")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate class; the document whose id names the class is the one to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("class_id"))
