import random
import re

import pytest

from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.repeated_passages import LENGTH, remove_repeats

_VOCABULARY = [f"{a}{b}" for a in ("ka", "Lo", "mi", "über", "sol") for b in ("", "ra", "ten", "vu", "zz.")]


def _sentence(rng, n):
    return " ".join(rng.choice(_VOCABULARY) for _ in range(n))


def _corpus(seed):
    """Made-up documents: copies, edited copies, a passage many share, documents that repeat themselves."""
    rng = random.Random(seed)
    shared = _sentence(rng, 40)
    docs = [_sentence(rng, rng.randint(0, 150)) for _ in range(60)]
    docs += [docs[k] for k in range(0, 60, 6)]
    for k in range(0, 60, 3):
        words = docs[k].split(" ")
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = rng.choice(_VOCABULARY)
        docs.append(" ".join(words))
    docs += [f"{_sentence(rng, 20)} {shared} {_sentence(rng, 9)}" for _ in range(25)]
    docs += [f"{shared} {shared}", "a" * 350, "ab" * 200, "b" * LENGTH, "b" * (LENGTH - 1), "x", "", None]
    ids = rng.sample(range(10_000), len(docs))
    return list(zip(ids, docs))


def _without_repeats(docs):
    seen, out = {}, {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - LENGTH + 1):
            if data[k : k + LENGTH] in seen:
                gone[k : k + LENGTH] = b"\1" * LENGTH
            else:
                seen[data[k : k + LENGTH]] = doc_id
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[doc_id] = (sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("bucket_bytes", [24_000_000, 2_000])
def test_repeats_equal_brute_force(spark, monkeypatch, bucket_bytes):
    from ledgerline.llm import repeated_passages

    monkeypatch.setattr(repeated_passages.repeated_spans, "__defaults__", (bucket_bytes,))
    docs = _corpus(1)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(frame).collect()}
    assert found == _without_repeats(docs)


def test_repeats_with_null_and_repeated_ids(spark):
    text = "".join(map(str, range(200)))
    rows = [(None, text), (5, text), (5, text), (7, text), (7, "short")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"kept": F.lit(7), "n_spans": F.lit("x")})
    found = sorted((r.doc_id or -1, r.n_removed) for r in remove_repeats(frame).collect())
    assert found == [(-1, 0), (5, len(text)), (5, len(text)), (7, 0), (7, len(text))]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _groups(docs, words, percent):
    sets = {}
    for doc_id, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc_id] = {tuple(w[k : k + words]) for k in range(max(len(w) - words + 1, 1))} if w else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {d: (len(sets[d]), root(d), root(d) == d) for d in sets}


@pytest.mark.parametrize(("words", "part_size"), [(2, 512), (5, 512), (2, 4)])
def test_groups_equal_brute_force(spark, words, part_size):
    docs = _corpus(2)
    # A chain in which neighbours are alike and the ends are not, and many different copies of one text.
    rng = random.Random(4)
    chain = _sentence(rng, 120).split(" ")
    for k in range(30):
        docs.append((20_000 + k, " ".join(chain)))
        chain[4 * k : 4 * k + 4] = [f"new{k}"] * 4
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(frame, shingle_words=words, part_size=part_size).collect()}
    assert found == _groups(docs, words, 80)


def test_groups_of_odd_rows(spark, odd_texts):
    rows = [(k, t) for k, t in enumerate(odd_texts)] + [(None, "One two."), (5, "One two."), (5, "other words here")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert len(found) == len(rows)
    assert {r.component_id for r in found if r.doc_id == 6} == {5}
    assert all(r.component_id == r.doc_id for r in found if not r.n_shingles)
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}
