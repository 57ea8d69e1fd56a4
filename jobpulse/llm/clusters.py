"""Exact k-means over vectors of whole numbers, with a distance matrix that is updated in place.

Every vector keeps its exact inner products with all centroids. When the centroids move, a
product changes only by the vector's components where its centroid changed, so a round adds
those differences instead of comparing every vector with every centroid anew. The products lie
in a table in the shared folder; each round reads the last one, writes the next and drops the old.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.work import Workspace

#: Components beyond this size could overflow an exact squared distance.
LARGEST = 2**24


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix of its own, one row per list."""
    return np.array(column.flatten(), np.int64).reshape(len(column), width)


def _product(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point, which is faster, while they stay below 2^53."""
    if len(vector) * float(np.abs(rows).max(initial=0)) * float(np.abs(vector).max(initial=0)) < 2**53:
        return (rows.astype(float) @ vector.astype(float)).astype(np.int64)
    return rows @ vector


def _follow(old: np.ndarray, new: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add to every vector's products what the centroids' moves change, then pick the nearest."""
    moved, lengths = new - old, (new * new).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v, products = _rows(batch["v"], new.shape[1]), _rows(batch["products"], len(new))
            for number in np.flatnonzero(moved.any(axis=1)):
                changed = np.flatnonzero(moved[number])
                products[:, number] += _product(v[:, changed], moved[number, changed])
            beyond = lengths - 2 * products
            cluster = beyond.argmin(axis=1)  # the first of equals
            distance = (v * v).sum(axis=1) + beyond[np.arange(len(v)), cluster]
            lists = pa.ListArray.from_arrays(np.arange(len(v) + 1, dtype=np.int32) * len(new), products.ravel())
            columns = [batch["vec_id"], batch["v"], lists, pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "v", "products", "cluster", "distance"])

    return run


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members and component sums of every cluster in a partition; the members count as component -1."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        if len(batch):
            cluster, v = batch["cluster"].to_numpy(), _rows(batch["v"], len(batch["v"][0]))
            counted = np.hstack([np.ones((len(v), 1), np.int64), v])
            for number in np.unique(cluster).tolist():
                totals[number] = totals.get(number, 0) + counted[cluster == number].sum(axis=0)
    for number, total in totals.items():
        columns = [pa.array([number] * len(total), pa.int32()), pa.array(range(-1, len(total) - 1), pa.int32()), pa.array(total)]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "component", "total"])


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of every cluster's vectors; an empty cluster keeps its centroid."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    parts = state.select("cluster", "v").mapInArrow(_sums, "cluster int, component int, total long")
    for row in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():  # clusters x components
        totals[row["cluster"], row["component"] + 1] = row["total"]
    filled = totals[:, 0] > 0
    out = centroids.copy()
    out[filled] = totals[filled, 1:] // totals[filled, :1]
    return out


def k_means(vectors: DataFrame, width: int, clusters: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Cluster vectors (vec_id, v: whole numbers): their members and the final centroids.

    Centroids start as the vectors whose ``seed:vec_id`` has the smallest SHA-256, and are numbered
    in that order. Each round assigns every vector to the nearest one by squared Euclidean distance
    (ties: smaller number) and moves each centroid to the floored mean of its vectors; then the
    vectors are assigned once more. Returns (vec_id, cluster, distance) and (cluster, centroid).

    Vectors that are null, hold a null or don't have ``width`` components take no part; a component
    beyond 2^24 raises an error, as distances might not be exact. Repeated rows count each. With fewer
    vectors than clusters each starts one; an empty table gives two empty ones. Other columns are ignored."""
    spark = vectors.sparkSession
    largest = F.array_max(F.transform("v", F.abs))
    exact = F.when(largest <= LARGEST, F.col("v")).otherwise(F.raise_error(F.lit("a component beyond 2^24")).cast("array<int>"))
    usable = (F.size("v") == width) & ~F.exists("v", F.isnull)
    state = vectors.select("vec_id", "v").where(usable).select("vec_id", exact.cast("array<int>").alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = state.orderBy(F.asc_nulls_last(order), "v").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), spark.createDataFrame([], "cluster int, centroid array<long>")
    new = np.array([r["v"] for r in first], np.int64)
    old, work = np.zeros_like(new), None
    schema = f"vec_id {state.schema['vec_id'].dataType.simpleString()}, v array<int>, products array<long>, cluster int, distance long"
    state = state.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(new)))
    for step in range(rounds + 1):
        followed, last = state.select("vec_id", "v", "products").mapInArrow(_follow(old, new), schema), work
        work = Workspace(spark, "clusters")
        state = work.save(followed if step < rounds else followed.select("vec_id", "cluster", "distance"))
        if last:
            last.close()
        if step < rounds:
            old, new = new, _means(state, new)
    return state, spark.createDataFrame(list(enumerate(new.tolist())), "cluster int, centroid array<long>")
