"""Nearest vectors by inner product, found with a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then put into the leaf that it is nearest to.  A query
walks the tree best branch first through a priority queue and collects leaves.  How many leaves it visits is
calibrated on sample queries whose true neighbours are known, so that the wanted recall is reached.  Leaves
are searched where their vectors lie: queries are sent to them, large leaves are split, and every part returns no
more than the neighbours asked for.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import materialized, sorted_groups


@dataclass
class Node:
    centre: np.ndarray
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def _power_of_two(vectors: np.ndarray) -> np.ndarray:
    """For each vector, as a column, the power of two just below its largest component."""
    return np.ldexp(1.0, np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1] - 1)


def k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Centres of at most ``k`` clusters."""
    centres = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(vectors, centres)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, vectors)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return np.unique(centres, axis=0)


class ClusterTree:
    """Clusters of clusters: each node has at most ``branches`` children, each leaf about ``leaf_size`` sample vectors."""

    def __init__(self, sample: np.ndarray, branches: int = 12, leaf_size: int = 128, seed: int = 5):
        self.leaves: list[Node] = []
        self.root = self._grow(sample, sample.mean(axis=0), branches, leaf_size, np.random.Generator(np.random.PCG64(seed)))

    def _grow(self, vectors, centre, branches, leaf_size, rng) -> Node:
        node = Node(centre)
        centres = k_means(vectors, min(branches, -(-len(vectors) // leaf_size)), rng) if len(vectors) > leaf_size else ()
        if len(centres) > 1:
            own = _nearest(vectors, centres)
            node.children = [self._grow(vectors[own == k], c, branches, leaf_size, rng) for k, c in enumerate(centres) if (own == k).any()]
        if len(node.children) < 2:
            node.children, node.leaf = [], len(self.leaves)
            self.leaves.append(node)
        return node

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre among all leaves."""
        centres = np.array([n.centre for n in self.leaves])
        return np.concatenate([_nearest(vectors[a : a + 4096], centres) for a in range(0, len(vectors), 4096)]) if len(vectors) else np.zeros(0, int)

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves that a best-first walk reaches."""
        queue, found, count = [(0.0, 0, self.root)], [], 1
        while queue and len(found) < leaves:
            _, _, node = heapq.heappop(queue)
            if node.leaf >= 0:
                found.append(node.leaf)
            for child in node.children:
                heapq.heappush(queue, (-float(query @ child.centre), count, child))
                count += 1
        return found


def calibrate(tree: ClusterTree, sample: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """Leaves to visit so that, over ``queries``, this share of the ``k`` nearest sample vectors is met."""
    leaf = tree.assign(sample)
    needed = []
    for q in queries:
        near = np.argsort(-(sample @ q), kind="stable")[: k + 1]
        rank = np.empty(len(tree.leaves), int)
        rank[tree.visit(q, len(tree.leaves))] = np.arange(len(tree.leaves))
        needed.append(rank[leaf[near]] + 1)
    return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
    recall: float = 0.98, sample_rows: int = 20_000, sample_queries: int = 300, part_rows: int = 4096,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found other rows of every row where ``is_query`` holds.

    ``score`` is the inner product in double precision; equal scores go by the smaller id.  Rows with a null id
    and vectors that are null, zero, or hold a null or non-finite number take no part, nor do those whose
    length is not the most common one.  No row with the query's id is its neighbour.

    The tree is fitted on at most ``sample_rows`` vectors; every vector is indexed.
    """
    spark = vectors.sparkSession
    value = F.transform(F.col(embedding), lambda x: x.cast("double"))
    sound = F.exists(value, lambda x: x != 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), value.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))
    )
    schema = "query_id long, rank int, vec_id long, score double"
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    size = sizes["size"]
    rows = rows.where(F.size("vector") == size)
    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("vec_id", "vector")).select("vector").limit(sample_rows).collect()])
    tree = ClusterTree(sample)
    visits = calibrate(tree, sample, sample[:sample_queries], k, recall)
    shared = spark.sparkContext.broadcast(tree)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)

    def placed(batches):
        for batch in batches:
            leaf = shared.value.assign(matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf.astype(np.int32))], [*batch.schema.names, "leaf"])

    def routed(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                leaves = [shared.value.visit(q, visits) for q in matrix(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(leaves, pa.list_(pa.int32()))], ["vec_id", "vector", "leaves"])

    indexed = materialized(rows.mapInArrow(placed, "vec_id long, vector array<double>, is_query boolean, leaf int"), "vector-leaves")
    parts = {r.leaf: -(-r["count"] // part_rows) for r in indexed.groupBy("leaf").count().collect()}
    part_count = F.element_at(F.create_map(*[F.lit(int(x)) for pair in parts.items() for x in pair]), F.col("leaf"))
    candidates = indexed.select("leaf", F.pmod(F.xxhash64("vec_id"), part_count).cast("int").alias("part"), F.lit(0).alias("asks"), "vec_id", "vector")
    queries = (
        indexed.where("is_query").select("vec_id", "vector").mapInArrow(routed, "vec_id long, vector array<double>, leaves array<int>")
        .select("vec_id", "vector", F.explode("leaves").alias("leaf"))
        .select("leaf", F.explode(F.sequence(F.lit(0), F.coalesce(part_count, F.lit(1)).cast("int") - 1)).alias("part"), F.lit(1).alias("asks"), "vec_id", "vector")
    )

    def searched(batches):
        leaf, ids, own = None, None, None
        for group in sorted_groups(batches, 3, max_rows=part_rows):
            here = (group["leaf"][0].as_py(), group["part"][0].as_py())
            new_ids, new = group["vec_id"].to_numpy(), matrix(group["vector"].combine_chunks())
            if not group["asks"][0].as_py():
                more = here == leaf
                ids, own = (np.concatenate([ids, new_ids]), np.concatenate([own, new])) if more else (new_ids, new)
                order = np.argsort(ids, kind="stable")
                leaf, ids, own = here, ids[order], own[order]
            elif here == leaf:
                for a in range(0, len(new), 512):
                    yield best_of(new_ids[a : a + 512], new[a : a + 512], ids, own)

    def best_of(query_ids, queries, ids, own):
        # Equal vectors must tie, whatever the matrix product rounds: the choice looks at 40 bits, counted from the
        # sizes of the two vectors, so that a very long one does not blur the others.
        size = _power_of_two(own)
        scores = (queries / _power_of_two(queries)) @ (own / size).T
        scores = np.round(scores * 2.0**40) * (size.T / 2.0**40)
        scores[query_ids[:, None] == ids] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        kept = (np.take_along_axis(scores, best, axis=1) > -np.inf).ravel()
        asked = np.repeat(np.arange(len(queries)), best.shape[1])[kept]
        found = best.ravel()[kept]
        exact = np.einsum("ij,ij->i", queries[asked], own[found])
        return pa.record_batch([pa.array(query_ids[asked]), pa.array(ids[found]), pa.array(exact)], names=["query_id", "vec_id", "score"])

    found = (
        candidates.unionByName(queries).repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks")
        .mapInArrow(searched, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
