"""Toxicity scores from a logistic regression over hashed word n-grams.

Features of a text are its distinct words, word pairs and pairs that skip one word, hashed to a fixed
number of buckets.  The weights are learnt by FTRL-proximal: every coordinate has its own learning rate,
and an L1 penalty keeps most weights at exactly zero, so the model that is broadcast stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StructField, StructType

from ledgerline.llm.byte_windows import mix
from ledgerline.llm.columns import small_batches, text_blocks
from ledgerline.llm.words import word_digests


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float
    bits: int

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << self.bits)
        out[self.buckets] = self.weights
        return out


def text_features(texts: pa.Array, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Feature buckets of each text, in blocks: (first row, row of each distinct feature, its bucket)."""
    for first, end, data, offsets in text_blocks(texts):
        h, at = word_digests(data, offsets)
        rows = np.repeat(np.arange(end - first), np.diff(at))
        keys, owner = [h], [rows]
        for gap in (1, 2):
            same = rows[gap:] == rows[:-gap]
            keys.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:] + np.uint64(gap))[same])
            owner.append(rows[gap:][same])
        bucket = (np.concatenate(keys) >> np.uint64(64 - bits)).astype(np.int64)
        pairs = np.unique((np.concatenate(owner) << bits) | bucket)
        yield first, pairs >> bits, pairs & ((1 << bits) - 1)


def train_ftrl(
    rows: list[tuple[np.ndarray, int]], bits: int, alpha: float = 2.0, beta: float = 1.0, l1: float = 10.0,
    l2: float = 0.01, epochs: int = 5,
) -> ToxicityModel:
    """FTRL-proximal over (feature buckets, label) rows.  Without rows the model answers "not toxic"."""
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    positive = sum(y for _, y in rows)
    intercept, seen = float(np.log((positive + 0.5) / (len(rows) - positive + 1.5))), 1.0
    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            x, y = rows[k]
            zx, nx = z[x], n[x]
            w = np.where(np.abs(zx) <= l1, 0.0, (np.sign(zx) * l1 - zx) / ((beta + np.sqrt(nx)) / alpha + l2))
            p = 1.0 / (1.0 + np.exp(-np.clip(w.sum() + intercept, -35, 35)))
            g = p - y
            root = np.sqrt(nx + g * g)
            z[x] = zx + g - (root - np.sqrt(nx)) / alpha * w
            n[x] = nx + g * g
            seen += g * g
            intercept -= 0.1 * g / np.sqrt(seen)
    w = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    used = np.flatnonzero(w)
    return ToxicityModel(used, w[used], intercept, bits)


def _picked(labels: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` of the labelled ids, those with the smallest hashes."""
    usable = labels.where(F.col("label").isin(0, 1) & F.col("id").isNotNull()).groupBy("id").agg(F.max("label").cast("int").alias("label"))
    share = min(1.0, 1.2 * max_rows / max(1, usable.count()))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    # The share keeps what is sorted small at any number of labels.
    return usable.where(place < int(share * (1 << 40))).orderBy(place, "id").limit(max_rows)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, bits: int = 20, doc_id: str = "doc_id", text: str = "text", label: str = "label"
) -> ToxicityModel:
    """Fit on the documents that ``labels`` (doc_id, label) marks with 0 or 1; other labels are left out.

    At most ``max_rows`` labelled documents take part, chosen by a hash of their id, so the fit has a fixed
    cost at any corpus size and does not depend on the order of rows.  Their ids go to all tasks, and no other text
    is moved.  Of several rows with one id, one takes part, and it is toxic if any of its labels says so.
    """
    picked = _picked(labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label")), max_rows)
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(picked), "id").select("text", "label", "id")

    def features(batches):
        for batch in small_batches(batches):
            found = [b""] * batch.num_rows
            for first, owner, bucket in text_features(batch.column(0), bits):
                starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else []
                for a, b in zip(starts, [*starts[1:], len(owner)]):
                    found[first + int(owner[a])] = bucket[a:b].astype(np.int32).tobytes()
            yield pa.record_batch([pa.array(found, pa.binary()), batch.column(1), batch.column(2)], names=["x", "y", "id"])

    made = rows.mapInArrow(features, StructType([StructField("x", BinaryType()), StructField("y", IntegerType()), StructField("id", rows.schema["id"].dataType)]))
    learnt = made.groupBy("id").agg(F.min(F.struct("x", "y")).alias("row")).select("id", "row.x", "row.y").toArrow().sort_by("id")
    # Views of the received data: the driver holds the features once, and only while it trains.
    model = train_ftrl([(np.frombuffer(x.as_buffer(), np.int32), y.as_py()) for x, y in zip(learnt["x"], learnt["y"])], bits)
    del learnt
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Every row with a ``score`` from 0 to 1; whole texts are read, and a null text counts as empty.

    A column named like ``score`` is replaced.
    """
    docs = docs.drop(score) if score in docs.columns else docs
    at = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        model = shared.value
        weights = model.dense()
        for batch in small_batches(batches):
            total = np.full(batch.num_rows, model.intercept)
            for first, owner, bucket in text_features(batch.column(at), model.bits):
                add = np.bincount(owner, weights[bucket])
                total[first : first + len(add)] += add
            value = 1.0 / (1.0 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], [*batch.schema.names, score])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(score, DoubleType())]))
