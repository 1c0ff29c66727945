"""Fingerprints of documents from content-defined chunks.

A gear hash runs over the bytes of a text, and a chunk ends where its top bits are zero.  The rule looks at the
last 16 bytes only, so an insertion moves the chunk borders next to it and no others.  Chunk sizes are normalised:
up to the usual size a border needs more zero bits, beyond it fewer.  The fingerprint is the set of chunk digests
with their lengths, and two texts are compared by the length that they share.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerline.llm.byte_windows import span_digests
from ledgerline.llm.columns import text_blocks

_GEAR = np.random.Generator(np.random.PCG64(11)).integers(0, 2**16, size=256).astype(np.uint16)
MIN_CHUNK, USUAL_CHUNK, MAX_CHUNK = 16, 32, 160
_EASY, _HARD = np.uint16(1 << 11), np.uint16(1 << 9)  # border where the hash is below: 5 or 7 zero bits on top
_ENTRY = np.dtype([("digest", "<u8"), ("length", "<u4")])


def chunk_borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of the chunks of each text ``data[offsets[i]:offsets[i + 1]]``, in order."""
    h = _GEAR[data]
    for k in (1, 2, 4, 8):
        h[k:] += h[:-k] << np.uint16(k)
    soft = np.flatnonzero(h < _EASY)
    hard = (h[soft] < _HARD).tolist()
    at = np.searchsorted(soft, offsets).tolist()
    soft = (soft + 1).tolist()
    ends: list[int] = []
    for k, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for i in range(at[k], at[k + 1]):
            size = soft[i] - start
            if size < USUAL_CHUNK and (size < MIN_CHUNK or not hard[i]):
                continue
            while size > MAX_CHUNK:
                start += MAX_CHUNK
                ends.append(start)
                size -= MAX_CHUNK
            if size >= MIN_CHUNK:
                start = soft[i]
                ends.append(start)
        while stop - start > MAX_CHUNK:
            start += MAX_CHUNK
            ends.append(start)
        if stop > start:
            ends.append(stop)
    return np.array(ends, np.int64)


def chunk_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text its distinct chunks as (digest, length), by rising digest; an empty or null text has none."""
    out: list[np.ndarray] = []
    for _, _, data, offsets in text_blocks(texts):
        ends = chunk_borders(data, offsets)
        starts = np.zeros(len(ends), np.int64)
        starts[1:] = ends[:-1]
        entries = np.empty(len(ends), _ENTRY)
        entries["digest"], entries["length"] = span_digests(data, starts, ends), ends - starts
        owner = np.searchsorted(offsets, starts, side="right") - 1
        order = np.lexsort((entries["digest"], owner))
        owner, entries = owner[order], entries[order]
        new = np.ones(len(ends), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (entries["digest"][1:] != entries["digest"][:-1])
        owner, entries = owner[new], entries[new]
        cuts = np.searchsorted(owner, np.arange(len(offsets)))
        out += [entries[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the chunk length of ``a`` that ``b`` holds too; an empty set lies wholly in an empty one only."""
    if not len(a):
        return float(not len(b))
    if not len(b):
        return 0.0
    at = np.minimum(np.searchsorted(b["digest"], a["digest"]), len(b) - 1)
    shared = b["digest"][at] == a["digest"]
    return float(a["length"][shared].sum() / a["length"].sum())


def fingerprint_string(chunks: np.ndarray) -> str:
    """Chunk set as text: base64 of the (digest, length) entries."""
    return base64.b64encode(chunks.tobytes()).decode()


def read_fingerprint(value: str) -> np.ndarray:
    """The chunk set that :func:`fingerprint_string` wrote."""
    return np.frombuffer(base64.b64decode(value), _ENTRY)


def with_fingerprint(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Every row with the fingerprint of its whole text; a column of that name is replaced."""
    docs = docs.drop(fingerprint)
    at = docs.columns.index(text)

    def add(batches):
        for batch in batches:
            own = [fingerprint_string(c) for c in chunk_sets(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.string())], [*batch.schema.names, fingerprint])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(fingerprint, StringType())]))


def with_similarity(docs: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Every row with the fingerprint of its text and the likeness of other texts in the same row.

    ``others`` maps a text column to the name of its likeness, from 0 to 1: the share of ``text``, by chunk
    length, that the other text contains.  Each other column also gives ``<column>_fingerprint``.  Null texts
    are empty; an empty text is like an empty text only.  Other columns with the names of the new ones are replaced.
    """
    names = ["fingerprint", *(f"{c}_fingerprint" for c in others), *others.values()]
    docs = docs.drop(*names)
    at = [docs.columns.index(c) for c in (text, *others)]
    fields = [StructField(c, StringType()) for c in names[: len(at)]] + [StructField(c, DoubleType()) for c in names[len(at) :]]
    docs_schema = docs.schema.fields

    def compare(batches):
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                own, *rest = [chunk_sets(batch.column(k)) for k in at]
                found = [pa.array([fingerprint_string(c) for c in sets], pa.string()) for sets in (own, *rest)]
                found += [pa.array([containment(a, b) for a, b in zip(own, sets)], pa.float64()) for sets in rest]
                yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *names])

    return docs.mapInArrow(compare, StructType([*docs_schema, *fields]))
