"""Groups of near-duplicate documents.

Documents are compared by their sets of word shingles.  Fast similarity sketching gives every set a fixed number
of coordinates in time that hardly depends on that number: in each round every shingle falls into one random
coordinate, and after as many rounds as there are coordinates each is filled in turn, so none stays empty.  Two sets
agree in a coordinate as often as they are alike.  Sets that agree in a whole band of coordinates are compared in full.

Documents with equal sets count once.  Sets that meet in bands, directly or through others, form a cluster.  A small cluster
is compared in one task.  A large one is cut into parts; once each part is linked up, a few members of every group found
there, and all those outside of the cluster's main group, are compared with the whole cluster, block by block.
Only pairs that the main group already joins are passed over, since they can't change a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.byte_windows import mix
from ledgerline.llm.columns import materialized, small_batches, sorted_groups, text_blocks
from ledgerline.llm.components import connected_components
from ledgerline.llm.words import word_digests

_EMPTY = np.uint64(2**64 - 1)
_ROUND = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle digests of each text, in blocks: (first row, digests by row, offsets).

    A shingle is ``words`` consecutive words; a text with fewer words has one shingle of them all, and a text without words none.
    """
    for first, _, data, offsets in text_blocks(texts):
        digests, at = word_digests(data, offsets)
        count = np.diff(at)
        rows = np.repeat(np.arange(len(count)), count)
        whole = digests.copy()
        for k in range(1, words):
            inside = np.flatnonzero(np.arange(len(digests)) + k < at[rows + 1])
            whole[inside] = mix(whole[inside] * np.uint64(3) + digests[inside + k])
        position = np.arange(len(digests)) - at[rows]
        full = (position + words <= count[rows]) | (position == 0)
        rows, whole = rows[full], whole[full]
        order = np.lexsort((whole, rows))
        rows, whole = rows[order], whole[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (whole[1:] != whole[:-1])
        rows, whole = rows[new], whole[new]
        yield first, whole, np.searchsorted(rows, np.arange(len(count) + 1))


def sketch(digests: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Similarity sketches with ``size`` coordinates of the sets ``digests[offsets[i]:offsets[i + 1]]``."""
    n = len(offsets) - 1
    out = np.full(n * size, _EMPTY)
    rows = np.repeat(np.arange(n), np.diff(offsets))
    for turn in range(2 * size):
        if not len(rows):
            break
        h = mix(digests + np.uint64(int(_ROUND) * (turn + 1) % 2**64))
        place = (h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if turn < size else np.full(len(h), turn - size, np.uint64)
        np.minimum.at(out, rows * size + place.astype(np.int64), np.uint64(turn << 32) | (h & np.uint64(0xFFFFFFFF)))
        open_rows = (out.reshape(n, size) == _EMPTY).any(axis=1)
        left = open_rows[rows]
        if not left.all():
            rows, digests = rows[left], digests[left]
    return out.reshape(n, size)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One key for every ``rows`` coordinates; the same coordinates elsewhere give another key."""
    bands = sketches.reshape(len(sketches), -1, rows)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * _ROUND, bands.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * np.uint64(5) + bands[:, :, k])
    return keys


def set_digest(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A digest of each whole set."""
    total = np.zeros(len(digests) + 1, np.uint64)
    np.cumsum(mix(digests ^ _ROUND), out=total[1:])
    return mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64)) >> np.uint64(1)


def links_between(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sorted sets that share at least ``percent`` percent of their union."""
    values, owner = np.concatenate(right), np.repeat(np.arange(len(right)), [len(r) for r in right])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    sizes = np.array([len(r) for r in right])
    found_left, found_right = [], []
    for k, own in enumerate(left):
        a, b = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
        count = b - a
        index = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(a, count)
        shared = np.bincount(owner[index], minlength=len(right))
        near = np.flatnonzero(100 * shared >= percent * (sizes + len(own) - shared))
        found_left.append(np.full(len(near), k))
        found_right.append(near)
    return np.concatenate(found_left), np.concatenate(found_right)


def joined(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the first one that the links (a, b) lead to."""
    first = np.arange(size)
    while True:
        before = first.copy()
        np.minimum.at(first, a, first[b])
        np.minimum.at(first, b, first[a])
        first = first[first]
        if (first == before).all():
            return first


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80, bands: int = 40,
    band_rows: int = 6, part_size: int = 512,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked if their shingle sets share at least ``percent`` percent of their union, and
    ``component_id`` is the smallest id that links reach.  ``kept`` marks the document with that id.  Texts that are
    null or without words are linked with nothing.  Rows with the same id and text fall into the same component,
    and all those with its smallest id are kept.  A row with a null id is kept only if no other row of its component has an id.

    A pair that is just alike enough is missed with a chance of (1 - 0.8**6)**40, about 5 in a million, at the default bands.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def sketched(batches):
        for batch in small_batches(batches):
            for first, digests, offsets in shingle_sets(batch.column(1), shingle_words):
                keys = band_keys(sketch(digests, offsets, bands * band_rows), band_rows).view(np.int64)
                size = np.diff(offsets)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, len(size)), pa.array(size), pa.array(set_digest(digests, offsets).view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), pa.array(keys.ravel())),
                    ],
                    names=["doc_id", "n_shingles", "digest", "bands"],
                )

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = materialized(source.mapInArrow(sketched, f"doc_id {id_type}, n_shingles long, digest long, bands array<long>"), "sketches")
    full = sketches.where(F.col("n_shingles") > 0)

    # Clusters: every set is tied to the smallest one in each of its bands.
    keys = full.select("digest", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("digest").alias("hub"), F.max("digest").alias("most")).where(F.col("hub") < F.col("most")).select("key", "hub")
    clusters = connected_components(keys.join(hubs, "key").select("digest", "hub").distinct(), "digest", "hub")
    sized = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    clusters = materialized(
        clusters.join(sized, "component").select(F.col("component").alias("cluster"), F.col("node").alias("digest"), F.ceil(F.col("members") / part_size).cast("int").alias("parts")),
        "clusters",
    )
    owners = full.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).join(clusters, "digest")

    def with_sets(batches):
        for batch in small_batches(batches):
            for first, digests, offsets in shingle_sets(batch.column(3), shingle_words):
                own = set_digest(digests, offsets).view(np.int64)
                wanted = np.flatnonzero(own == batch.column(1).slice(first, len(own)).to_numpy())
                sets = [digests[offsets[k] : offsets[k + 1]].tobytes() for k in wanted]
                part = batch.slice(first, len(own)).take(pa.array(wanted))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(sets, pa.binary())], ["cluster", "digest", "parts", "shingles"])

    members = materialized(
        owners.join(source, "doc_id").select("cluster", "digest", "parts", "text").mapInArrow(with_sets, "cluster long, digest long, parts int, shingles binary"),
        "cluster-sets",
    )
    part = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")

    def linked(batches):
        """Links of the asking rows with the others of a part; a part without asking rows is linked within itself."""
        for group in sorted_groups(batches, 3):
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            digests, asks = group["digest"].to_numpy(), group["asks"].to_numpy() == 1
            left, right = (np.flatnonzero(asks), np.flatnonzero(~asks)) if asks.any() else (np.arange(len(sets)),) * 2
            if len(left) and len(right) and len(sets) > 1:
                a, b = links_between([sets[k] for k in left], [sets[k] for k in right], percent)
                # One link a member is enough to hold a group together.
                first = joined(left[a], right[b], len(sets))
                tied = np.flatnonzero(digests != digests[first])
                yield pa.record_batch([pa.array(digests[tied]), pa.array(digests[first[tied]])], names=["a", "b"])

    def link(rows: DataFrame) -> DataFrame:
        return rows.repartition("cluster", "part", "block").sortWithinPartitions("cluster", "part", "block").mapInArrow(linked, "a long, b long")

    columns = ["cluster", "part", "block", "asks", "digest", "shingles"]
    links = materialized(link(members.select("cluster", part.alias("part"), F.lit(0).alias("block"), F.lit(0).alias("asks"), "digest", "shingles")), "links-in-parts")
    found = materialized(connected_components(links), "groups")
    large = members.where(F.col("parts") > 1)
    if large.limit(1).count():
        asked = large.select(F.col("digest").alias("seen")).where(F.lit(False))
        for everyone in (False, True):
            groups = large.select("cluster", "digest", "parts", "shingles").join(found.withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
            if everyone:
                counts = groups.groupBy("cluster", "component").count()
                main = counts.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
                asking = groups.join(main, "cluster").where(F.col("component") != F.col("main"))
            else:
                asking = groups.withColumn("turn", F.row_number().over(Window.partitionBy("component").orderBy(F.xxhash64("digest")))).where(F.col("turn") <= 4)
            asking = materialized(asking.select("cluster", "digest", "parts", "shingles").join(asked, F.col("digest") == F.col("seen"), "left_anti"), "asking")
            blocks = asking.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("blocks"))
            questions = asking.join(blocks, "cluster").select(
                "cluster", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.pmod(F.xxhash64("digest", F.lit(1)), F.col("blocks")).cast("int").alias("block"),
                F.lit(1).alias("asks"), "digest", "shingles",
            )
            answers = large.join(blocks, "cluster").select(
                "cluster", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("asks"), "digest", "shingles"
            )
            more = link(questions.select(columns).unionByName(answers.select(columns)))
            tied = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
            found = materialized(connected_components(tied.unionByName(more)), "groups")
            asked = asked.unionByName(asking.select(F.col("digest").alias("seen")))

    grouped = full.select("doc_id", "digest").join(found.withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    first_of = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = found.join(first_of, "component").select(F.col("node").alias("digest"), "component_id").unionByName(
        first_of.join(found.select(F.col("node").alias("component")), "component", "left_anti").select(F.col("component").alias("digest"), "component_id")
    )
    return sketches.drop("bands").withColumn("key", F.when(F.col("n_shingles") > 0, F.col("digest"))).join(names.withColumnRenamed("digest", "key"), "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce(F.col("component_id") == F.col("doc_id"), F.isnull("component_id")).alias("kept")
    )
