"""Near-duplicate vectors through a flat neighbour graph with robustly pruned lists.

Vectors go to the shards of their nearest cluster centres, so shards overlap. Each
shard builds neighbour lists and prunes neighbours that a closer one already leads
to. A vector's lists from all its shards are united,
and each neighbour leads back. Searches then run in every
shard from its medoid and widen through all vectors within range; each pair is
verified in double precision. A brute-force audit of every fiftieth vector measures
recall, and overlap grows until it suffices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.tables import saved

DEGREE = 24
POOL = 64
BEAM = 16
#: A neighbour is dropped if another is this many times closer to it than the vector is.
ALPHA = 1.2
#: Numbers that a search holds at once in one table, whatever the size of a shard or the length of a list.
HELD = 1 << 22
MADE = pa.schema([("id", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of unit length, in double precision."""
    rows = np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.zeros((0, 1))
    rows = rows.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means centres of the sample."""
    found = sample[np.random.default_rng(3).permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = (sample @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(size > 0, sums / np.maximum(size, 1e-12), found)
    return found


def neighbour_lists(rows: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` pruned neighbours of each row (-1: none), from its ``POOL`` nearest."""
    n, small = len(rows), rows.astype(np.float32)
    pool = min(POOL, n - 1)
    lists = np.full((n, DEGREE), -1, np.int64)
    step = max(1, min(512, HELD // max(n, 1)))
    for i in range(0, n if pool else 0, step):
        near = small[i:i + step] @ small.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -2
        chosen = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        gap = 1 - np.take_along_axis(near, chosen, axis=1)
        order = np.argsort(gap, axis=1)
        chosen, gap = np.take_along_axis(chosen, order, axis=1), np.take_along_axis(gap, order, axis=1)
        points = small[chosen]
        between = 1 - points @ points.transpose(0, 2, 1)
        alive, taken = np.ones(gap.shape, bool), np.zeros(len(chosen), np.int64)
        for k in range(pool):
            keep = np.flatnonzero(alive[:, k] & (taken < DEGREE))
            lists[i + keep, taken[keep]] = chosen[keep, k]
            taken[keep] += 1
            alive[keep] &= ALPHA * between[keep, k] > gap[keep]
    return lists


def _lists(ids: np.ndarray, near: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours within the shard as row numbers, one list after the other, and where each list starts and the last one ends."""
    near = near.combine_chunks()
    owner = np.repeat(np.arange(len(ids)), near.value_lengths().to_numpy(zero_copy_only=False))
    other = near.flatten().to_numpy()
    place = np.minimum(np.searchsorted(ids, other), len(ids) - 1)
    here = ids[place] == other
    return place[here], np.concatenate([[0], np.cumsum(np.bincount(owner[here], minlength=len(ids)))])


def _dot(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Similarity of pairs of rows, a bounded number at a time."""
    step = max(1, HELD // left.shape[1])
    return np.concatenate([np.zeros(0, left.dtype)] + [np.einsum("ij,ij->i", left[i[at:at + step]], right[j[at:at + step]]) for at in range(0, len(i), step)])


def _search(rows: np.ndarray, lists: tuple[np.ndarray, np.ndarray], queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) pairs of similarity ``least`` or more: greedy from the medoid, then through everything in range."""
    n, small = len(rows), rows.astype(np.float32)
    members, starts = lists
    lengths = np.diff(starts)
    seen = np.zeros((len(queries), n), bool)
    opened = np.zeros((len(queries), n), bool)
    near = np.full((len(queries), n), -2, np.float32)
    line = np.arange(len(queries))
    medoid = int((small @ small.mean(axis=0)).argmax())

    def visit(query: np.ndarray, row: np.ndarray) -> None:
        fresh = ~seen[query, row]
        query, row = query[fresh], row[fresh]
        seen[query, row] = True
        near[query, row] = _dot(small, queries[query], small, row)

    def widen(query: np.ndarray, row: np.ndarray) -> None:
        opened[query, row] = True
        # Lists may be long: a popular vector is a neighbour of many.
        ends = np.cumsum(lengths[row])
        first = 0
        while first < len(row):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + HELD, side="right")))
            size = lengths[row[first:last]]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            visit(np.repeat(query[first:last], size), members[np.repeat(starts[row[first:last]], size) + within])
            first = last

    visit(line, np.full(len(line), medoid))
    visit(line, queries)
    for _ in range(BEAM):
        best = np.where(opened, np.float32(-3), near).argmax(axis=1)
        widen(line, best)
    while True:
        query, row = np.nonzero((near >= least - 0.02) & ~opened)
        if not len(query):
            break
        widen(query, row)
    query, row = np.nonzero(near >= least - 1e-4)
    linked = (_dot(rows, queries[query], rows, row) >= least) & (queries[query] != row)
    return query[linked], row[linked]


def _apart(earlier: np.ndarray, query: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether the two vectors of a pair share no earlier shard."""
    new = np.ones(len(query), bool)
    step = HELD // earlier.shape[1] ** 2
    for i in range(0, len(query), step):
        mine, other = earlier[query[i:i + step], :, None], earlier[row[i:i + step], None, :]
        new[i:i + step] = ~((mine == other) & (mine >= 0)).any(axis=(1, 2))
    return new


def _shard_links(table: pa.Table, least: float) -> pa.Table:
    """Per vector of a shard, its links that no earlier shard counts, and the smallest id it is tied to here."""
    table = table.sort_by("id")
    ids, rows, copies = table["id"].to_numpy(), _matrix(table["vector"]), table["copies"].to_numpy()
    shard = table["shard"][0].as_py()
    earlier = np.stack([np.pad(np.array([s for s in own if s < shard], np.int64), (0, 16), constant_values=-1)[:16] for own in table["shards"].to_pylist()])
    lists = _lists(ids, table["near"])
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    step = max(1, HELD // len(ids))
    for i in range(0, len(ids), step):
        queries = np.arange(i, min(i + step, len(ids)))
        query, row = _search(rows, lists, queries, least)
        query = queries[query]
        new = _apart(earlier, query, row)
        links += np.bincount(query[new], copies[row[new]], len(ids)).astype(np.int64)
        before = None
        while before is None or (before != root).any():
            before = root.copy()
            np.minimum.at(root, query, root[row])
            np.minimum.at(root, row, root[query])
            np.minimum.at(root, before, root)
            root = root[root]
    return pa.table([pa.array(ids), pa.array(ids[root]), pa.array(links)], schema=MADE)


def _shard_lists(table: pa.Table) -> pa.Table:
    ids = table["id"].to_numpy()
    lists = neighbour_lists(_matrix(table["vector"]))
    return pa.table({"id": ids, "near": pa.array([ids[own[own >= 0]].tolist() for own in lists], pa.list_(pa.int64()))})


def _placed(distinct: DataFrame, middles: np.ndarray, overlap: int) -> DataFrame:
    """Each vector once per shard of its nearest centres, with the list of these shards."""
    shared = distinct.sparkSession.sparkContext.broadcast(middles)

    def nearest(vectors: pa.Array) -> pa.Array:
        order = np.argsort(-(_matrix(vectors) @ shared.value.T), axis=1, kind="stable")[:, :overlap]
        return pa.array(np.sort(order, axis=1).tolist(), pa.list_(pa.int64()))

    return distinct.withColumn("shards", F.arrow_udf(nearest, "array<bigint>")("vector")).withColumn("shard", F.explode("shards"))


def _exact_links(distinct: DataFrame, least: float, every: int, most: int) -> DataFrame:
    """Brute force: ``id`` and ``exact`` links of the audited vectors, against all vectors in blocks."""
    sample = distinct.where(F.col("id") % every == 0).orderBy(F.xxhash64("id")).limit(most).select("id", "vector").toArrow()
    shared = distinct.sparkSession.sparkContext.broadcast((sample["id"].to_numpy(), _matrix(sample["vector"])))

    def count(batches):
        ids, rows = shared.value
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            other, copies = _matrix(batch.column(1)), batch.column(2).to_numpy()
            for i in range(0, len(other) if len(ids) else 0, 2048):
                total += (rows @ other[i:i + 2048].T >= least) @ copies[i:i + 2048]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], names=["id", "exact"])

    return distinct.select("id", "vector", "copies").mapInArrow(count, "id long, exact long").groupBy("id").agg(F.sum("exact").alias("exact"))


def near_vectors(embeddings: DataFrame, least: float = 0.9, vec_id: str = "vec_id", vector: str = "embedding", shard_rows: int = 4000,
                 overlap: int = 4, sampled: int = 20_000, least_recall: float = 0.97, audit_every: int = 50, audit_most: int = 2000) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` (smallest id reachable by links) for every row of ``embeddings``.

    Equal vectors are searched once and counted as often as they occur. A vector that
    is null, zero or of another length than most, or holds a null or non-finite
    number, has no links. Centres are fitted to ``sampled`` vectors; all are indexed.
    """
    rows = embeddings.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False))
    fit = rows.where(usable)
    size = fit.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    lonely = rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if size is None:
        return lonely
    fit = fit.where(F.size("vector") == size[0])
    distinct = saved(fit.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    sample = _matrix(distinct.orderBy(F.xxhash64("id")).limit(sampled).select("vector").toArrow()["vector"])
    middles = centres(sample, max(1, -(-distinct.count() // shard_rows)))
    exact = saved(_exact_links(distinct, least, audit_every, audit_most), "vector_audit")
    while True:
        placed = saved(_placed(distinct, middles, min(overlap, len(middles), 16)), "vector_shards")
        lists = placed.select("shard", "id", "vector").groupBy("shard").applyInArrow(_shard_lists, "id long, near array<long>")
        edges = lists.select("id", F.explode("near").alias("other"))
        united = edges.union(edges.select("other", "id")).groupBy("id").agg(F.collect_set("other").alias("near"))
        ready = placed.join(united, "id", "left").withColumn("near", F.coalesce("near", F.array().cast("array<long>")))
        found = saved(ready.groupBy("shard").applyInArrow(lambda table: _shard_links(table, least), "id long, root long, links long"), "vector_links")
        counts = found.groupBy("id").agg(F.sum("links").alias("links")).join(distinct.select("id", "copies"), "id")
        audit = exact.join(counts, "id").agg(F.sum(F.col("links") + F.col("copies")), F.sum("exact")).first()
        if not audit[1] or audit[0] >= least_recall * audit[1] or overlap >= min(16, len(middles)):
            break
        overlap *= 2
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = distinct.join(counts.select("id", "links"), "id").join(roots, "id", "left")
    named = named.select("vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    linked = fit.join(named, "vector").select(F.col("id").alias("vec_id"), "n_links", "component_id")
    return linked.union(lonely.join(linked.select("vec_id"), "vec_id", "left_anti"))


def vector_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding; the first vector of each component is kept."""
    found = near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
