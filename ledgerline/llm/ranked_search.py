"""The best documents of a corpus for each of a set of texts, by shared terms.

Terms are runs of letters, digits and all characters beyond ASCII; A to Z count as a to z.  Documents are reduced
to the terms that the searched items hold.  Each task puts its documents into prefix trees, the most frequent terms
first, so that similar documents share a path.  A subtree knows the most occurrences of each of its terms and
its smallest length factor, which bound the score of every document below.  The search for an item goes depth first
into the most promising subtree and leaves out those that cannot reach its best documents so far.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import materialized, text_blocks
from ledgerline.llm.words import word_digests

_BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_NO_ID = 2**63 - 1
#: Subtrees of at most so many documents are scored as a whole.
LEAF_DOCUMENTS = 128
#: A tree is closed once its documents hold so many terms.
TREE_TERMS = 1 << 20


def occurrence_score(tf: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    """What ``tf`` occurrences of a term of weight 1 add in a document with length factor ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


@dataclass(frozen=True)
class Items:
    """The searched texts: their ids, and the distinct terms of each as places in ``vocabulary`` (sorted digests)."""

    ids: list[int]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def read_items(rows: list[tuple[int, str]]) -> Items:
    """Rows of the same id are one item."""
    found = defaultdict(list)
    ids, texts = [r[0] for r in rows], pa.array([r[1] for r in rows], pa.string())
    for first, end, data, offsets in text_blocks(texts):
        h, at = word_digests(data, offsets, _BETWEEN_TERMS)
        for k in range(end - first):
            found[ids[first + k]].append(h[at[k] : at[k + 1]])
    counted = {i: np.unique(np.concatenate(parts), return_counts=True) for i, parts in found.items()}
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in counted.values())]))
    return Items(list(counted), vocabulary, [np.searchsorted(vocabulary, h) for h, _ in counted.values()], [n for _, n in counted.values()])


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, n, terms, tf) of rows (id, text): number of all terms, and the places and occurrences of those in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def vectors(batches):
        known = np.append(shared.value, np.uint64(0))
        size = len(known) - 1
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                h, at = word_digests(data, offsets, _BETWEEN_TERMS)
                place = np.searchsorted(known[:-1], h)
                hit = (known[place] == h) & (place < size)
                owner = np.repeat(np.arange(end - first), np.diff(at))
                pairs, tf = np.unique(owner[hit] * size + place[hit], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(end - first + 1) * size).astype(np.int32)
                lists = [pa.ListArray.from_arrays(cuts, pa.array(v.astype(np.int32))) for v in (pairs % max(size, 1), tf)]
                yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(np.diff(at).astype(np.int64)), *lists], names=["id", "n", "terms", "tf"])

    return docs.mapInArrow(vectors, "id long, n long, terms array<int>, tf array<int>")


@dataclass
class _Subtree:
    """Documents ``first`` to ``end`` of a tree, which share their first ``depth`` terms."""

    first: int
    end: int
    depth: int
    terms: np.ndarray
    highest: np.ndarray  # bound of what each of the terms can add to a document's score, for a weight of 1
    children: list[_Subtree] | None = field(default=None)


class DocumentTree:
    """Prefix tree of term vectors; its subtrees are made when a search first enters them."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, offsets: np.ndarray, terms: np.ndarray, tf: np.ndarray):
        """Vectors ``terms[offsets[i]:offsets[i + 1]]`` in rising order, none of them empty."""
        keys = terms.astype(">u4").tobytes()
        order = np.array(sorted(range(len(ids)), key=lambda i: keys[4 * offsets[i] : 4 * offsets[i + 1]]), np.int64)
        lengths = np.diff(offsets)[order]
        self.at = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(offsets[order] - self.at[:-1], lengths) + np.arange(self.at[-1])
        self.ids, self.m = ids[order], m[order]
        self.terms, self.tf = terms[source], tf[source].astype(np.int64)
        self.adds = occurrence_score(self.tf, np.repeat(self.m, lengths))
        self.root = self._subtree(0, len(ids), 0)

    def _subtree(self, first: int, end: int, depth: int) -> _Subtree:
        a, b = self.at[first], self.at[end]
        order = np.argsort(self.terms[a:b], kind="stable")
        terms = self.terms[a:b][order]
        starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
        most = np.maximum.reduceat(self.tf[a:b][order], starts)
        return _Subtree(first, end, depth, terms[starts], occurrence_score(most, int(self.m[first:end].min())))

    def _vector(self, i: int) -> np.ndarray:
        return self.terms[self.at[i] : self.at[i + 1]]

    def children(self, node: _Subtree) -> list[_Subtree]:
        """Subtrees by the next term, small neighbours together; none if the documents are to be scored as a whole."""
        if node.children is None:
            node.children = []
            low, high = self._vector(node.first), self._vector(node.end - 1)
            size = min(len(low), len(high))
            depth = node.depth + int(np.argmin(np.append(low[node.depth : size] == high[node.depth : size], False)))
            if node.end - node.first > LEAF_DOCUMENTS and depth < max(len(low), len(high)):
                rows = np.arange(node.first, node.end)
                ended = self.at[rows + 1] - self.at[rows] == depth
                following = np.where(ended, -1, self.terms[np.minimum(self.at[rows] + depth, len(self.terms) - 1)])
                cuts = [*(node.first + np.flatnonzero(following[1:] != following[:-1]) + 1), node.end]
                start = held = node.first
                for cut in cuts:
                    if cut - start > LEAF_DOCUMENTS and held > start:
                        node.children.append(self._subtree(start, held, depth))
                        start = held
                    held = cut
                node.children.append(self._subtree(start, held, depth))
        return node.children

    def scores(self, node: _Subtree, weights: np.ndarray) -> np.ndarray:
        """Exact scores of all documents of a subtree; ``weights`` has one for every term."""
        a, b = self.at[node.first], self.at[node.end]
        return np.add.reduceat(weights[self.terms[a:b]] * self.adds[a:b], self.at[node.first : node.end] - a)


def _bound(node: _Subtree, terms: np.ndarray, weights: np.ndarray) -> int:
    at = np.minimum(np.searchsorted(node.terms, terms), len(node.terms) - 1)
    return int((weights * node.highest[at])[node.terms[at] == terms].sum())


def search_tree(tree: DocumentTree, terms: np.ndarray, weights: np.ndarray, every: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]):
    """The ``k`` best (scores, ids) of the tree's documents and those in ``best``, best first, ties by id.

    ``every`` has the item's weight of each term of the vocabulary.
    """
    scores, ids = best
    waiting = [(_bound(tree.root, terms, weights), tree.root)]
    while waiting:
        bound, node = waiting.pop()
        if bound < (scores[-1] if len(scores) == k else 1):
            continue
        if below := tree.children(node):
            waiting += sorted(((_bound(c, terms, weights), c) for c in below), key=lambda x: x[0])
            continue
        found = tree.scores(node, every)
        good = np.flatnonzero(found >= (scores[-1] if len(scores) == k else 1))
        if len(good):
            scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, tree.ids[node.first + good]])
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
    return scores, ids


def _trees(batches, rank: np.ndarray, documents: int, all_terms: int) -> Iterator[DocumentTree]:
    """Trees of bounded size from batches of term vectors."""

    def tree() -> DocumentTree:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, tf = (table.column(c).combine_chunks() for c in ("terms", "tf"))
        offsets = terms.offsets.to_numpy().astype(np.int64)
        place = rank[terms.values.to_numpy()[offsets[0] : offsets[-1]]]
        order = np.lexsort((place, np.repeat(np.arange(len(terms)), np.diff(offsets))))
        m = 25 + 75 * table.column("n").to_numpy() * documents // all_terms
        counts = tf.values.to_numpy()[offsets[0] : offsets[-1]]
        return DocumentTree(table.column("id").to_numpy(), m, offsets - offsets[0], place[order], counts[order])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(2).flatten())
        if size >= TREE_TERMS:
            yield tree()
            held, size = [], 0
    if held:
        yield tree()


def _search_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    spark = docs.sparkSession
    vectors = materialized(term_vectors(docs, items.vocabulary), "term-vectors")
    documents, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    counted = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(items.vocabulary), np.int64)
    df[counted.column("term").to_numpy()] = counted.column("count").to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    rank = np.empty(len(df), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
    order = [np.argsort(rank[t]) for t in items.terms]
    searched = [(i, rank[t][o], (weight[t] * n)[o]) for i, t, n, o in zip(items.ids, items.terms, items.repeats, order) if len(t)]
    shared = spark.sparkContext.broadcast((searched, rank))

    def search(batches):
        searched, rank = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(searched)
        every = np.zeros(len(rank), np.int64)
        for tree in _trees(batches, rank, documents, all_terms):
            for i, (_, terms, weights) in enumerate(searched):
                every[terms] = weights
                best[i] = search_tree(tree, terms, weights, every, k, best[i])
                every[terms] = 0
        for (item, *_), (scores, ids) in zip(searched, best):
            if len(ids):
                yield pa.record_batch([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], names=["item", "id", "score"])

    filled = vectors.where(F.size("terms") > 0).withColumn("id", F.coalesce("id", F.lit(_NO_ID)))
    return filled.mapInArrow(search, "item long, id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", block_bytes: int = 1 << 20,
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores above 0 for every item.

    A term weighs ``1000 * ln((2 * N + 2) / (2 * df + 1))``, rounded down, where df of N documents with terms hold
    it.  Its ``tf`` occurrences add that times :func:`occurrence_score`, and a longer document's count less.
    All documents and whole texts are read.  Equal scores go by id, null ids last.  Ids are whole numbers; null texts have no terms, items without
    terms no rows, and rows with the same item id are one item.  Other columns are not read.

    Items are searched in blocks of about ``block_bytes`` of text, each with a pass over the documents, so what the driver and the tasks hold of
    them stays small.  Terms are compared by 64-bit digests.
    """
    texts = items.select(F.col(item_id).cast("long").alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    blocks = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    read = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    found = None
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        part = _search_block(read, read_items([tuple(r) for r in rows]), k)
        found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        F.col("item").alias(item_id), "rank", F.when(F.col("id") != _NO_ID, F.col("id")).alias(doc_id), "score"
    )
