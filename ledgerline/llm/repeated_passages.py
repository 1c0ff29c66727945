"""Removing passages that occur earlier in the corpus, byte for byte.

Every byte that lies in a string of ``LENGTH`` bytes with an earlier occurrence is removed.  To find such strings
without sorting every suffix of the corpus, each string is represented by one suffix: of all suffixes that start in it
with room for ``LEAD`` bytes, the one whose leading bytes have the smallest digest.  Equal strings choose the same suffix,
and neighbouring strings mostly share theirs, so about one suffix in 35 is kept.

Suffixes are dealt to buckets by ranges of their leading bytes.  Splitters from a sample of the texts make the ranges
about equally full.  Suffixes that share their leading bytes are always in one range, so no boundary cuts through a
repeat.  A bucket sorts its suffixes key by key, the later keys only where the earlier ones tie, and compares neighbours:

* equal surroundings: the later one is a repeat as a whole;
* no other suffix with these leading bytes: nothing is repeated;
* the same lead in different surroundings, as at the ends of a repeated passage: the strings are compared one by one.

Repeats within the rows of one task are settled before the shuffle, so a passage that most documents share sends few
rows to its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ledgerline.llm.byte_windows import doubled, mix, sliding_min
from ledgerline.llm.columns import materialized, text_blocks

LENGTH, LEAD = 100, 32
_LOWEST = -(2**63)
#: Share of the texts that the splitters come from.
_SAMPLED = 0.01
#: Suffixes with the same lead and different surroundings that a task sends on; the others need a closer look anyway.
_SAME_LEAD = 64
_PLACE = np.dtype([("doc", "<i8"), ("tag", "<i4"), ("first", "<u4"), ("last", "<u4")])
_SUFFIX = np.dtype([("lead", "<u8"), ("around", "<u8"), ("at", _PLACE), ("state", "u1")])
_STRING = np.dtype([("lead", "<u8"), ("string", "<u8"), ("at", _PLACE)])
_COMPARE, _REPEAT, _MIXED = 0, 1, 2


def string_digests(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of ``LENGTH`` bytes: its digest, and place and lead digest of the suffix that stands for it."""
    n = len(data) - LENGTH + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    levels = doubled(data, 6)
    leads = mix(levels[5])
    strings = mix(mix(levels[6][:n] + np.uint64(7)) + levels[5][64 : 64 + n]) * np.uint64(0x9E3779B97F4A7C15) + levels[2][96 : 96 + n]
    bits = max(len(leads).bit_length(), 1)
    low = np.uint64((1 << bits) - 1)
    smallest = sliding_min((leads & ~low) | np.arange(len(leads), dtype=np.uint64), LENGTH - LEAD + 1)[:n]
    place = (smallest & low).astype(np.int64)
    return strings, place, leads[place]


def suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chosen suffixes of the texts ``data[offsets[i]:offsets[i + 1]]``: lead and surroundings digests, text, and the
    first and last of the strings that each stands for (starts, in the text).

    A lead starts with three of the bytes themselves, so leads sort as the suffixes do; a digest of all ``LEAD`` bytes follows.
    """
    strings, place, lead = string_digests(data)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(strings)]
    start = np.flatnonzero(np.arange(len(strings)) + LENGTH <= offsets[1:][owner]) if len(strings) else np.zeros(0, np.int64)
    place, owner = place[start], owner[start]
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(start))[: len(begin)] - 1
    a, b = start[begin], start[end]
    around = mix(mix(strings[a]) + strings[b] + (b - a).astype(np.uint64) * np.uint64(1_000_003) + (place[begin] - a).astype(np.uint64))
    text = owner[begin]
    ahead = np.zeros(len(begin), np.uint64)
    for k in range(3):
        ahead = (ahead << np.uint64(8)) | data[place[begin] + k]
    return (ahead << np.uint64(39)) | (lead[a] >> np.uint64(25)), around, text, a - offsets[text], b - offsets[text]


def _sorted(rows: np.ndarray, key: str, then: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by ``key``, ``then`` and place, the later keys only where the earlier tie; and where (key) and (key, then) begin."""
    order = np.argsort(rows[key], kind="stable")
    k = rows[key][order]
    tied = np.zeros(len(k), bool)
    tied[1:] = k[1:] == k[:-1]
    tied[:-1] |= tied[1:]
    some = np.flatnonzero(tied)
    part = rows[order[some]]
    order[some] = order[some][np.lexsort((part["at"]["first"], part["at"]["doc"], part[then], part[key]))]
    k, t = rows[key][order], rows[then][order]
    new = np.ones(len(k), bool)
    new[1:] = k[1:] != k[:-1]
    newer = new.copy()
    newer[1:] |= t[1:] != t[:-1]
    return order, new, newer


def _later(at: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Which sorted places lie after the first place of their run."""
    run = np.flatnonzero(begins)[np.cumsum(begins) - 1]
    return (at["doc"] != at["doc"][run]) | (at["first"] != at["first"][run])


def judge_suffixes(rows: np.ndarray, limit: int | None = None) -> np.ndarray:
    """Set ``state`` of suffixes: repeats as a whole, and those with one lead and different surroundings.

    With ``limit``, only suffixes beyond so many different surroundings of a lead count as the latter; the others
    stay to be compared with those of other tasks.
    """
    rows = rows.copy()
    open_rows = np.flatnonzero(rows["state"] == _COMPARE)
    part = rows[open_rows]
    if not len(part):
        return rows
    order, lead, around = _sorted(part, "lead", "around")
    state = np.where(_later(part["at"][order], around), _REPEAT, _COMPARE)
    group = np.cumsum(lead) - 1
    kinds = np.cumsum(around) - 1
    nth = kinds - kinds[np.flatnonzero(lead)][group]
    mixed = nth >= limit if limit else np.bincount(group, around)[group] > 1
    state[(state == _COMPARE) & mixed] = _MIXED
    part["state"][order] = state
    rows[open_rows] = part
    return rows


def _dealt(rows: np.ndarray, bucket: np.ndarray, kind: int) -> Iterator[tuple[int, int, bytes]]:
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows[order], bucket[order]
    begins = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(rows) else []
    for a, b in zip(begins, [*begins[1:], len(rows)]):
        yield int(bucket[a]), kind, rows[a:b].tobytes()


def _packets(found: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    bucket, kind, rows = zip(*found) if found else ((), (), ())
    return pa.record_batch([pa.array(bucket, pa.int32()), pa.array(kind, pa.int32()), pa.array(rows, pa.binary())], names=["bucket", "kind", "rows"])


def _spans(at: np.ndarray, lead: np.ndarray | None = None) -> pa.RecordBatch:
    lead = np.zeros(len(at), np.int64) if lead is None else lead.view(np.int64)
    return pa.record_batch(
        [pa.array(np.ascontiguousarray(at[c]).astype(t)) for c, t in (("doc", np.int64), ("tag", np.int32), ("first", np.int64), ("last", np.int64))] + [pa.array(lead)],
        names=["doc", "tag", "first", "last", "lead"],
    )


_PACKET_FIELDS, _SPAN_FIELDS = "bucket int, kind int, rows binary", "doc long, tag int, first long, last long, lead long"


def sampled_splitters(docs: DataFrame, ranges: int) -> np.ndarray:
    """Leads that cut the suffixes of (doc, tag, text) rows into about equal ranges; only these reach the driver."""

    def leads(batches):
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                yield pa.record_batch([pa.array(suffixes(data, offsets)[0].astype(np.int64))], names=["lead"])

    if ranges < 2:
        return np.zeros(0, np.uint64)
    sampled = docs.select("text").sample(_SAMPLED, seed=5).mapInArrow(leads, "lead long")
    found = sampled.agg(F.percentile_approx("lead", [k / ranges for k in range(1, ranges)], max(10_000, 20 * ranges))).first()[0]
    return np.unique(np.array(found or [], np.uint64))


def repeated_spans(docs: DataFrame, bucket_bytes: int = 24_000_000) -> DataFrame:
    """(doc, tag, first, last) for rows (doc, tag, text): repeated strings start at ``first`` to ``last`` of the text."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = int(size // bucket_bytes) + 1
    splitters = sampled_splitters(docs, buckets)

    def chosen(batches):
        for batch in batches:
            doc, tag = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            found = []
            for first, _, data, offsets in text_blocks(batch.column(2)):
                lead, around, text, a, b = suffixes(data, offsets)
                rows = np.zeros(len(lead), _SUFFIX)
                rows["lead"], rows["around"] = lead, around
                rows["at"]["doc"], rows["at"]["tag"], rows["at"]["first"], rows["at"]["last"] = doc[first + text], tag[first + text], a, b
                found.append(rows)
            if found:
                rows = judge_suffixes(np.concatenate(found), limit=_SAME_LEAD)
                # Settled suffixes only pass through, so any bucket will do.
                anywhere = (mix(rows["at"]["doc"].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                bucket = np.where(rows["state"] == _COMPARE, np.searchsorted(splitters, rows["lead"], side="right"), anywhere)
                yield _packets(list(_dealt(rows, bucket, 0)))

    def compared(batches):
        rows = [np.frombuffer(r, _SUFFIX) for batch in batches for r in batch.column(2).to_pylist()]
        if rows:
            rows = judge_suffixes(np.concatenate(rows))
            rows = rows[rows["state"] != _COMPARE]
            # A lead of 0 says that the whole span is repeated.
            lead = np.where(rows["state"] == _MIXED, rows["lead"] | np.uint64(1), np.uint64(0))
            for a in range(0, len(rows), 100_000):
                yield _spans(rows["at"][a : a + 100_000], lead[a : a + 100_000])

    judged = materialized(docs.mapInArrow(chosen, _PACKET_FIELDS).repartitionById(buckets, F.col("bucket")).mapInArrow(compared, _SPAN_FIELDS), "suffixes")
    mixed = judged.where(F.col("lead") != 0)
    total = mixed.count()
    shares = int(total // 20_000) + 1
    # Leads with more than a bucket's share of the spans; there are fewer of them than buckets.
    common = np.array(sorted(r.lead for r in mixed.groupBy("lead").count().where(F.col("count") > max(total // shares, 1000)).collect()), np.int64).view(np.uint64)

    def looked_up(batches):
        for batch in batches:
            found = []
            for doc, tag, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                for s in spans:
                    found.append((doc, tag, s["first"], s["last"], s["lead"], data[s["first"] : s["last"] + LENGTH]))
            lead = np.array([f[4] for f in found], np.int64).view(np.uint64)
            split = np.isin(lead, common)
            at = np.array([f[:4] for f in found], _PLACE)
            out = []
            if split.any():
                rows = strings_of(at[split], lead[split], [found[k][5] for k in np.flatnonzero(split)])
                order, _, string = _sorted(rows, "string", "lead")
                # Of strings that repeat within these rows, the first asks; the others are settled.
                later = np.empty(len(rows), bool)
                later[order] = _later(rows["at"][order], string)
                out += _dealt(rows[~later], (mix(rows["string"][~later]) % np.uint64(shares)).astype(np.int64), 1)
                out += _dealt(rows[later], (mix(rows["at"]["doc"][later].astype(np.uint64)) % np.uint64(shares)).astype(np.int64), 2)
            bucket = (mix(lead) % np.uint64(shares)).astype(np.int64)
            whole = np.flatnonzero(~split)
            whole = whole[np.argsort(bucket[whole], kind="stable")]
            begins = np.flatnonzero(np.r_[True, np.diff(bucket[whole]) != 0]) if len(whole) else []
            for a, b in zip(begins, [*begins[1:], len(whole)]):
                rows = np.zeros(b - a, [("lead", "<u8"), ("at", _PLACE)])
                rows["lead"], rows["at"] = lead[whole[a:b]], at[whole[a:b]]
                texts = b"".join([found[k][5] for k in whole[a:b]])
                out.append((int(bucket[whole[a]]), 3, int(b - a).to_bytes(8, "little") + rows.tobytes() + texts))
            if out:
                yield _packets(out)

    def strings_of(at: np.ndarray, lead: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Every single string of the spans, with its digest."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        count = at["last"].astype(np.int64) - at["first"] + 1
        begin = np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        rows = np.zeros(len(nth), _STRING)
        rows["lead"], rows["at"] = np.repeat(lead, count), np.repeat(at, count)
        rows["string"] = string_digests(data)[0][np.repeat(begin, count) + nth]
        rows["at"]["first"] += nth.astype(np.uint32)
        rows["at"]["last"] = rows["at"]["first"]
        return rows

    def strings_compared(batches):
        rows, settled = [], []
        for batch in batches:
            for kind, value in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if kind == 3:
                    n = int.from_bytes(value[:8], "little")
                    head = np.frombuffer(value, [("lead", "<u8"), ("at", _PLACE)], n, 8)
                    rows.append(strings_of(head["at"], head["lead"], [value[8 + head.nbytes :]]))
                else:
                    (rows if kind == 1 else settled).append(np.frombuffer(value, _STRING))
        found = [s["at"] for s in settled]
        if rows:
            every = np.concatenate(rows)
            order, _, string = _sorted(every, "string", "lead")
            at = every["at"][order]
            found.append(at[_later(at, string)])
        if found:
            at = np.concatenate(found)
            at = at[np.lexsort((at["first"], at["tag"], at["doc"]))]
            if len(at):
                new = np.ones(len(at), bool)
                new[1:] = (at["doc"][1:] != at["doc"][:-1]) | (at["tag"][1:] != at["tag"][:-1]) | (at["first"][1:] > at["first"][:-1] + 1)
                begins = np.flatnonzero(new)
                merged = at[begins]
                merged["last"] = at["last"][np.append(begins[1:], len(at)) - 1]
                yield _spans(merged)

    looked = docs.join(mixed.groupBy("doc", "tag").agg(F.collect_list(F.struct("first", "last", "lead")).alias("spans")), ["doc", "tag"])
    strings = looked.select("doc", "tag", "text", "spans").mapInArrow(looked_up, _PACKET_FIELDS).repartitionById(shares, F.col("bucket")).mapInArrow(strings_compared, _SPAN_FIELDS)
    return judged.where(F.col("lead") == 0).unionByName(strings).drop("lead")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", whole_characters: bool = False) -> DataFrame:
    """Every row with ``n_removed``, ``n_spans`` and ``kept``, the bytes of its text that are no repeat.

    A byte is a repeat if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document with a
    smaller id, or further ahead in the same one.  Documents with a null id come first.  Rows that share an id are
    separate documents, none earlier than the other.  A null text is empty; strings never run on into another document.

    With ``whole_characters``, ``kept`` is a string, without the characters that a repeat's border cuts through.
    Other columns with the names of the new ones are replaced.
    """
    docs = docs.drop("n_removed", "n_spans", "kept")
    source = docs.withColumns(
        {"_doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(_LOWEST)), "_tag": F.hash(F.coalesce(text, F.lit("")))}
    )
    plain = source.select(F.col("_doc").alias("doc"), F.col("_tag").alias("tag"), F.coalesce(text, F.lit("")).alias("text"))
    spans = repeated_spans(plain).groupBy("doc", "tag").agg(F.collect_list(F.struct("first", "last")).alias("_spans")).withColumnsRenamed({"doc": "_doc", "tag": "_tag"})
    joined = source.join(spans, ["_doc", "_tag"], "left").select(*docs.columns, "_spans")
    text_at = docs.columns.index(text)

    def cut(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                removed, runs, kept = [], [], []
                for value, spans in zip(batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                    data = (value or "").encode()
                    gone, number, parts, end = 0, 0, [], -1
                    for a, b in sorted((s["first"], s["last"] + LENGTH) for s in spans or ()):
                        if a > end:
                            number += 1
                            parts.append(data[max(end, 0) : a])
                            gone += b - a
                            end = b
                        elif b > end:
                            gone += b - end
                            end = b
                    parts.append(data[max(end, 0) :])
                    removed.append(gone)
                    runs.append(number)
                    kept.append("".join(p.decode(errors="ignore") for p in parts) if whole_characters else b"".join(parts))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.string() if whole_characters else pa.binary())],
                    [*batch.schema.names[:-1], "n_removed", "n_spans", "kept"],
                )

    fields = [StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept", StringType() if whole_characters else BinaryType())]
    return joined.mapInArrow(cut, StructType([*docs.schema.fields, *fields]))
