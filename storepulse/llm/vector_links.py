"""Near-equal embeddings, found through a pivot-permutation index.

A sample of vectors serves as pivots. Each vector is described by its nearest pivots in order, and
enters the inverted lists of all pairs of them. Vectors that share at least two pivots (or the only one) so meet in a
list, where their exact cosine decides. The number of shared pivots below the list's own tells which
of the lists that two vectors have in common counts them, so each pair counts once.

Vectors of different lengths are never alike, so each length has its own pivots and lists. A length with
few vectors has one list for all of them.

Equal vectors are represented by one of them, and long lists are compared in blocks, so no group of
copies has to fit into one task. Null, zero and non-finite vectors link with nothing. Where an id repeats,
each of its rows is a vector of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import connected
from storepulse.llm.stage_tables import keep

SIMILAR = 0.9
NEAREST = 7                       # pivots that describe a vector
FEWEST_PIVOTS, MOST_PIVOTS = 128, 4096
BLOCK = 1_500                     # vectors of a list that one task compares with as many others


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` numbers as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def choose_pivots(vectors: DataFrame, size: int, rows: int) -> np.ndarray:
    """Some of the ``rows`` vectors of ``size`` numbers, chosen by hash, without those close to another one.

    Their number grows with the square root of ``rows``, from ``FEWEST_PIVOTS`` to ``MOST_PIVOTS``.

    Pivots inside one cluster of copies would say little about where a vector lies. Where all vectors point
    roughly the same way few pivots are left, even one. Their lists then hold most vectors, which all are
    compared: closer pivots would make shorter lists, but near-equal vectors would often miss each other.
    """
    count = min(MOST_PIVOTS, max(FEWEST_PIVOTS, math.isqrt(rows)))
    some = vectors.where(F.size("embedding") == size).orderBy(F.xxhash64("embedding"), "vec_id").limit(count)
    found = _unit(some.select("embedding").toArrow()["embedding"].combine_chunks(), size)
    chosen = [0]
    for i in range(1, len(found)):
        if (found[chosen] @ found[i]).max() < 0.8:
            chosen.append(i)
    return found[chosen]


def _nearest(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector the numbers of its nearest pivots, nearest first."""
    count = min(NEAREST, len(pivots))
    close = unit @ pivots.T
    part = np.argpartition(-close, count - 1, axis=1)[:, :count]
    return np.take_along_axis(part, np.argsort(-np.take_along_axis(close, part, axis=1), axis=1), axis=1)


def _describe(pivots: dict[int, np.ndarray]):
    """Arrow function: the nearest of the pivots of each vector's length; pivot 0 for all vectors of a length without any."""

    def nearest(vectors: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        counts = np.ones(len(vectors), dtype=np.int64)
        near = np.zeros((len(vectors), NEAREST), dtype=np.int64)
        for size, some in pivots.items():
            rows = np.flatnonzero(sizes == size)
            for at in range(0, len(rows), 2_000):
                part = rows[at:at + 2_000]
                found = _nearest(_unit(vectors.take(pa.array(part)), size), some)
                near[part, :found.shape[1]], counts[part] = found, found.shape[1]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()),
                                        pa.array(near[np.arange(NEAREST) < counts[:, None]], pa.int32()))

    return nearest


def _compare(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links in one list, or between two of its blocks: for each vector their number and the smallest vector they lead to."""
    table = pa.Table.from_batches(rows).combine_chunks()
    last, low, high = (key[i].as_py() for i in (2, 3, 4))
    ids, copies, block = (table[name].to_numpy() for name in ("vec_id", "copies", "block"))
    vectors = table["embedding"].combine_chunks()
    unit = _unit(vectors, len(vectors[0]))
    pivots = np.array(table["pivots"].to_pylist())
    present, column = np.unique(np.where(pivots <= last, pivots, last + 1), return_inverse=True)
    has = np.zeros((len(ids), len(present)), dtype=np.float32)
    has[np.repeat(np.arange(len(ids)), pivots.shape[1]), column.ravel()] = 1
    has = has[:, present <= last]
    a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
    linked = (unit[a] @ unit[b].T >= SIMILAR) & (has[a] @ has[b].T == min(2, pivots.shape[1]))
    if low == high:
        np.fill_diagonal(linked, False)
    links = np.zeros(len(ids), dtype=np.int64)
    links[a] += linked @ copies[b]
    if low != high:
        links[b] += copies[a] @ linked
    # The smallest neighbour on the other side; a pair's larger vector so always names one that it reaches.
    x, y = np.nonzero(linked)
    x, y = a[x], b[y]
    reach = ids.copy()
    np.minimum.at(reach, x, ids[y])
    np.minimum.at(reach, y, ids[x])
    edges = np.unique(np.stack([np.concatenate([ids[x], ids[y]]), np.concatenate([reach[y], reach[x]])], axis=1), axis=0)
    hit = links > 0
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([ids[hit], edges[:, 0]])), pa.array(np.concatenate([reach[hit], edges[:, 1]])),
         pa.array(np.concatenate([links[hit], np.zeros(len(edges), dtype=np.int64)]))], ["vec_id", "reaches", "links"])


def find_links(embeddings: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id`` for every vector."""
    vectors = embeddings.where(F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    sound = vectors.where(usable)
    classes = keep(sound.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    length = F.size("embedding").alias("length")
    common = classes.groupBy(length).count().where(F.col("count") > BLOCK).collect()  # lengths that one list is too short for
    pivots = {row["length"]: choose_pivots(classes, row["length"], row["count"]) for row in common}
    described = classes.withColumn("pivots", F.arrow_udf(_describe(pivots), "array<int>")("embedding"))
    pairs = F.expr("""if(size(near) = 1, array(named_struct('length', length, 'p', 0, 'q', 0)), flatten(transform(near, (p, i) ->
        transform(slice(near, i + 2, size(near)), q -> named_struct('length', length, 'p', p, 'q', q)))))""")
    listed = keep(described.select("*", length, F.sort_array("pivots").alias("near")).select(
        *described.columns, F.explode(pairs).alias("list")), "pivot-lists")
    sizes = listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
                                       F.count(F.lit(1)).alias("size")).where("size > 1")
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    met = (listed.join(sizes, "list").withColumn("block", block)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("vec_id", "copies", "embedding", "pivots", "block", "list.length", "list.p", "list.q",
                   F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    found = keep(met.groupBy("length", "p", "q", "low", "high").applyInArrow(_compare, "vec_id long, reaches long, links long"), "vector-links")
    groups = connected(found.select(F.col("vec_id").alias("a"), F.col("reaches").alias("b")))
    counted = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    result = (classes.join(counted, "vec_id", "left").join(groups, F.col("vec_id") == F.col("id"), "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    return sound.join(result, "embedding").select("vec_id", "n_links", "component_id").union(
        vectors.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id"))


def link_report(embeddings: DataFrame) -> DataFrame:
    """One row per vector: direct links, its component's smallest id, and whether it is that one."""
    return find_links(embeddings).withColumn("kept", F.col("vec_id") == F.col("component_id"))
