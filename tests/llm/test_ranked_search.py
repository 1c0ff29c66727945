import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import ranked_search
from ledgerline.llm.ranked_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _brute_force(docs, items, k):
    counted = [(d, Counter(_terms(t))) for d, t in docs]
    with_terms = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counted:
            m = 25 + 75 * sum(c.values()) * with_terms // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * with_terms + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t])
            if score > 0:
                scores.append((-score, d is None, d or 0, d))
        out += [(item, rank + 1, d, -s) for rank, (s, _, _, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.fixture
def corpus(odd_texts):
    # Made-up words; the rarer ones have high numbers, and one text is copied many times.
    draw = random.Random(4)
    word = lambda: f"w{int(draw.paretovariate(0.6))}"
    texts = [" ".join(word() for _ in range(draw.choice([0, 3, 20, 90]))) for _ in range(700)] + odd_texts
    texts += [texts[5] + " W1 w2 w3 w1"] * 200
    items = [(k, " ".join(texts[k * 9].split()[:25]) + " w1 w2 W2") for k in range(25)] + [(90, None), (91, "?!"), (92, "Größe É é"), (93, "not there")]
    return [(k, t) for k, t in enumerate(texts)] + [(None, "w1 w2 w3")], items


@pytest.mark.parametrize("leaf,tree,block_bytes", [(128, 1 << 20, 1 << 20), (3, 500, 400)])
def test_ranking_equals_brute_force(spark, monkeypatch, corpus, leaf, tree, block_bytes):
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(ranked_search, "TREE_TERMS", tree)
    docs, items = corpus
    found = rank_documents(
        spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), k=7, block_bytes=block_bytes,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == _brute_force(docs, items, 7)


def test_subtrees_are_left_out(monkeypatch):
    rows = [list(range(a, a + 5)) for a in range(0, 35) for _ in range(20)]
    terms = np.concatenate(rows)
    offsets = np.arange(len(rows) + 1) * 5
    tree = ranked_search.DocumentTree(np.arange(len(rows)), np.full(len(rows), 100), offsets, terms, np.ones(len(terms), int))
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", 20)
    scored = []
    monkeypatch.setattr(tree, "scores", lambda node, weights, f=tree.scores: scored.append(node) or f(node, weights))
    wanted, weights = np.arange(10, 15), np.full(5, 1000)
    every = np.zeros(40, int)
    every[wanted] = 1000
    scores, ids = ranked_search.search_tree(tree, wanted, weights, every, 10, (np.zeros(0, int), np.zeros(0, int)))
    assert ids.tolist() == list(range(200, 210))
    assert len(scored) == 1


def test_no_documents_and_no_items(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert rank_documents(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], items)).collect() == []
    assert rank_documents(spark.createDataFrame([(1, "a")], docs), spark.createDataFrame([], items)).collect() == []
