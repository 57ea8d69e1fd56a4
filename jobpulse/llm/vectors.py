"""Exact search for the vectors with the highest inner products, by KD-trees per shard.

Vectors are dealt to shards of bounded size and each shard is packed into a tree: median
splits, with the tight bounding box and smallest id of every node. Queries travel in blocks. A
block first searches one shard; the scores found there bound the search of all others, where a
node is opened only if its box could still hold a better vector.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobpulse.llm.work import Workspace

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
LEAF_ROWS = 128
FOUND = "query_id long, vec_id long, score long"


def quantized(embedding: Column | str, scale: int = 1024) -> Column:
    """Whole numbers floor(scale * x); null if the vector or a component is null or not finite."""
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, whole)


def _matrix(vectors: list[list[int]], width: int = 0) -> np.ndarray:
    """Rows of equal length; shorter vectors are filled with zeros."""
    out = np.zeros((len(vectors), max([width, *map(len, vectors)])), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


class Tree:
    """A balanced KD-tree over integer vectors, nodes numbered as in a heap."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.order = np.argsort(ids, kind="stable")
        self.spans, self.low, self.high, self.first_id = {}, {}, {}, {}
        waiting = [(1, 0, len(ids))]
        while waiting:
            node, a, b = waiting.pop()
            part = points[self.order[a:b]]
            self.spans[node], self.low[node], self.high[node] = (a, b), part.min(axis=0), part.max(axis=0)
            self.first_id[node] = int(ids[self.order[a:b]].min())
            if b - a > LEAF_ROWS and points.shape[1]:
                widest = int(np.argmax(self.high[node] - self.low[node]))
                middle = (b - a) // 2
                self.order[a:b] = self.order[a:b][np.argpartition(part[:, widest], middle, kind="introselect")]
                waiting += [(2 * node, a, a + middle), (2 * node + 1, a + middle, b)]
        self.ids, self.points = ids[self.order], points[self.order]
        # Products in floating point are exact while they stay below 2^53, and much faster.
        self.exact = float(np.abs(points).max(initial=0))
        del self.order

    def search(self, own: int, query: np.ndarray, k: int, floor: tuple[int, int] | None) -> list[tuple[int, int]]:
        """The best k as (score, -id), best first, of what beats ``floor``, the kth found elsewhere."""
        points = self.points
        if self.exact * float(np.abs(query).max(initial=0)) * max(1, len(query)) < 2**53:
            points, query = points.view(), query.astype(float)
        best: list[tuple[int, int]] = []
        reach = lambda n: -int(np.maximum(query * self.low[n], query * self.high[n]).sum())
        open_nodes = [(reach(1), 1)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            least = max(best[0] if len(best) == k else (-(2**63), 0), floor or (-(2**63), 0))
            if (-bound, -self.first_id[node]) < least:
                if -bound < least[0]:
                    break
                continue
            if 2 * node in self.spans:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(open_nodes, (reach(child), child))
                continue
            a, b = self.spans[node]
            scores = points[a:b] @ query
            for i in np.flatnonzero(scores >= least[0]):
                found = (int(scores[i]), -int(self.ids[a + i]))
                if -found[1] == own or (floor and found < floor):
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return sorted(best, reverse=True)


def _packed(vectors: DataFrame, rows: int, pack) -> DataFrame:
    """Deal vectors (vec_id, v) to groups of about ``rows`` and pack each into one binary value."""
    groups = max(1, -(-vectors.count() // rows))

    def packed(table: pa.Table) -> pa.Table:
        ids, points = table["vec_id"].to_numpy(), _matrix(table["v"].to_pylist())
        return pa.table({"number": table["number"][:1], "packed": pa.array([pickle.dumps(pack(ids, points))], pa.binary())})

    dealt = vectors.withColumn("number", F.pmod(F.xxhash64("vec_id", "v"), F.lit(groups)))
    return dealt.groupBy("number").applyInArrow(packed, "number long, packed binary")


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block, floors in zip(*(batch.column(c) for c in ("tree", "block", "floors"))):
                tree, (ids, points) = pickle.loads(tree.as_py()), pickle.loads(block.as_py())
                floors = {f["query_id"]: (f["score"], -f["vec_id"]) for f in floors.as_py() or ()}
                width = max(points.shape[1], tree.points.shape[1])
                if tree.points.shape[1] < width:
                    tree = Tree(tree.ids, np.pad(tree.points, ((0, 0), (0, width - tree.points.shape[1]))))
                points = np.pad(points, ((0, 0), (0, width - points.shape[1])))
                found = [(q, -i, s) for q, p in zip(ids.tolist(), points) for s, i in tree.search(q, p, k, floors.get(q))]
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the k vectors with the highest inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and v (whole numbers, see ``quantized``); other columns are ignored
    and rows with nulls take no part. A query doesn't find rows with its own id; ties go to the
    smaller vec_id. Shorter vectors count as filled with zeros. Repeated ids are one query
    (that with the smallest vector) but separate finds."""
    work, kept = Workspace(vectors.sparkSession, "vectors"), Workspace(vectors.sparkSession, "vectors_found")
    vectors = work.save(vectors.select("vec_id", "v").where("vec_id is not null and v is not null"))
    queries = work.save(queries.where("vec_id is not null and v is not null").groupBy("vec_id").agg(F.min("v").alias("v")))
    shards = work.save(_packed(vectors, SHARD_ROWS, Tree).withColumnsRenamed({"number": "shard", "packed": "tree"}))
    blocks = work.save(_packed(queries, BLOCK_ROWS, lambda ids, points: (ids, points)).withColumnsRenamed({"number": "block_no", "packed": "block"}))
    numbers = [r["shard"] for r in shards.select("shard").collect()]
    if not numbers:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    home = F.element_at(F.lit(numbers), (F.col("block_no") % len(numbers) + 1).cast("int"))
    none = F.lit(None).cast("array<struct<query_id:long,vec_id:long,score:long>>")
    first = blocks.withColumn("shard", home).withColumn("floors", none).join(shards, "shard")
    first = work.save(first.select("block_no", "tree", "block", "floors").mapInArrow(_search(k), FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    kth = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
    block_of = F.pmod(F.xxhash64("vec_id", "v"), F.lit(max(1, -(-queries.count() // BLOCK_ROWS))))
    floors = queries.select(F.col("vec_id").alias("query_id"), block_of.alias("block_no")).join(kth, "query_id")
    floors = floors.groupBy("block_no").agg(F.collect_list(F.struct("query_id", "vec_id", "score")).alias("floors"))
    others = blocks.join(floors, "block_no", "left").withColumn("shard", F.explode(F.filter(F.lit(numbers), lambda s: s != home)))
    others = others.join(shards, "shard").select("tree", "block", "floors").mapInArrow(_search(k), FOUND)
    found = kept.save(first.unionAll(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    work.close()
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
