import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import toxicity
from ledgerline.llm.language_model import (
    CONTEXT,
    LogBilinear,
    Trainer,
    Vocabulary,
    build_vocabulary,
    running_text,
    score_texts,
    start_model,
    text_stretches,
)
from ledgerline.llm.neighbours import nearest_vectors
from ledgerline.llm.toxicity import fit_toxicity, score_toxicity


def test_toxicity_finds_held_out_texts(spark):
    rng = np.random.default_rng(1)
    words = [f"w{k}" for k in range(300)]
    # Made-up insults mark the toxic rows.
    rows = [(" ".join([*rng.choice(words, 60), *(["zonk", "blarg"] if k % 5 == 0 else [])]), int(k % 5 == 0)) for k in range(600)]
    named = [(k, *row) for k, row in enumerate(rows)]
    labels = spark.createDataFrame([(k, y) for k, _, y in named[:400]] + [(7000, 1), (None, 1), (401, 3)], "doc_id long, label int")
    docs = spark.createDataFrame(named, "doc_id long, text string, label int")
    model = fit_toxicity(docs, labels)
    again = fit_toxicity(docs.repartition(5), labels.orderBy("label"))
    assert model.buckets.tolist() == again.buckets.tolist() and model.weights.tolist() == again.weights.tolist()
    features = {f for t, _ in rows[:400] for gap in (1, 2) for f in zip(t.split(), t.split()[gap:], [gap] * 60)}
    assert len(model.buckets) < 0.1 * len(features)
    found = score_toxicity(spark.createDataFrame(rows[400:], "text string, label int"), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.label) for r in found]) > 0.97


def test_toxicity_of_odd_rows(spark, odd_texts):
    frame = spark.createDataFrame([(t, 0.5) for t in odd_texts], "text string, score double")
    model = fit_toxicity(frame.selectExpr("1L AS doc_id", "text"), spark.createDataFrame([], "doc_id long, label int"))
    found = score_toxicity(frame, model)
    assert found.columns == ["text", "score"]
    assert all(0 <= r.score < 0.5 for r in found.collect())


def test_training_rows_are_bounded(spark, monkeypatch):
    # Many rows share one id; they count as one document.
    docs = spark.createDataFrame([(k if k % 3 else 0, f"w{k}") for k in range(3000)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    seen = []
    monkeypatch.setattr(toxicity, "train_ftrl", lambda rows, bits: seen.append(rows))
    fit_toxicity(docs, labels, max_rows=300)
    assert len(seen[0]) == 300


def test_training_follows_the_update_rule():
    rng = np.random.default_rng(5)
    rows = [(np.unique(rng.integers(0, 64, 9)), int(k % 3 == 0)) for k in range(80)]
    alpha, beta, l1, l2 = 2.0, 1.0, 0.5, 0.01
    z, n, intercept, seen = {}, {}, float(np.log(27.5 / 54.5)), 1.0

    def weight(i):
        if abs(z.get(i, 0)) <= l1:
            return 0.0
        return -(z[i] - math.copysign(l1, z[i])) / ((beta + math.sqrt(n[i])) / alpha + l2)

    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(2):
        for k in order.permutation(len(rows)):
            x, y = rows[k]
            w = {i: weight(i) for i in x}
            g = 1 / (1 + math.exp(-sum(w.values()) - intercept)) - y
            for i in x:
                sigma = (math.sqrt(n.get(i, 0) + g * g) - math.sqrt(n.get(i, 0))) / alpha
                z[i] = z.get(i, 0) + g - sigma * w[i]
                n[i] = n.get(i, 0) + g * g
            seen += g * g
            intercept -= 0.1 * g / math.sqrt(seen)
    model = toxicity.train_ftrl(rows, 6, alpha, beta, l1, l2, epochs=2)
    assert dict(zip(model.buckets.tolist(), model.weights)) == pytest.approx({i: weight(i) for i in sorted(z) if weight(i)})
    assert model.intercept == pytest.approx(intercept)


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(2)
    model = LogBilinear(*(rng.standard_normal(s).astype(np.float32) for s in ((8, 3), (7, 3), (4,), (7,))))
    before = rng.integers(0, 8, (1, 4))
    total = sum(np.exp(model.log_probabilities(before, np.array([w]))[0]) for w in range(7))
    assert total == pytest.approx(1, abs=1e-5)


def test_probabilities_over_groups_add_up_to_one():
    rng = np.random.default_rng(2)
    model = start_model(rng.dirichlet(np.ones(300)))
    assert len(model.starts) > 5
    model.target[:], model.group_target[:] = rng.standard_normal(model.target.shape), rng.standard_normal(model.group_target.shape)
    before = np.repeat(rng.integers(0, 301, (1, 5)), 300, axis=0)
    assert np.exp(model.log_probabilities(before, np.arange(300))).sum() == pytest.approx(1, abs=1e-4)


def test_training_tells_words_from_noise(monkeypatch):
    rng = np.random.default_rng(8)
    shares = rng.dirichlet(np.ones(12))
    model = LogBilinear(rng.standard_normal((13, 3)), rng.standard_normal((12, 3)), rng.standard_normal((5, 3)), np.log(shares))
    trainer = Trainer(model, noise=6)
    drawn, times = np.array([1, 4, 7]), np.array([3, 1, 2])
    monkeypatch.setattr(trainer, "draw", lambda _: (drawn, times))
    model.bias += rng.standard_normal(12)
    start, own, predicted = model.copy(), np.array([2, 4, 4, 9]), rng.standard_normal((4, 3))

    def loss(target, bias, predicted):
        """Minus the log of the chance to pick the real word out of itself and all draws, one by one."""
        total = 0
        for p, w in zip(predicted, own):
            ratio = lambda k: math.exp(p @ target[k] + bias[k]) / shares[k]
            total -= math.log(ratio(w) / (ratio(w) + sum(ratio(k) for k in np.repeat(drawn, times))))
        return total

    def slopes(*values, of):
        out = np.zeros(values[of].shape)
        for k in np.ndindex(out.shape):
            up, down = ([v.copy() for v in values] for _ in range(2))
            up[of][k] += 1e-5
            down[of][k] -= 1e-5
            out[k] = (loss(*up) - loss(*down)) / 2e-5
        return out

    at = start.target, start.bias, predicted
    found = trainer._contrast("target", "bias", 0, 12, predicted, own)
    assert found == pytest.approx(slopes(*at, of=2), abs=1e-4)
    for name, of in (("target", 0), ("bias", 1)):
        slope = slopes(*at, of=of)
        step = trainer.rate * slope / np.sqrt(1 + slope**2)
        assert getattr(model, name) == pytest.approx(getattr(start, name) - step, abs=1e-4)


def test_training_looks_up_each_context_vector_once_a_step(monkeypatch):
    rng = np.random.default_rng(9)
    offsets = np.array([0, 1, 30, 31, 400])
    words = rng.integers(0, 50, 400)
    running, places = running_text(words, offsets, 50)
    before = [[words[p - k] if p - k >= first else 50 for k in range(1, CONTEXT + 1)] for first, end in zip(offsets, offsets[1:]) for p in range(first, end)]
    model = start_model(rng.dirichlet(np.ones(50)))
    model.distance[:] = rng.standard_normal(model.distance.shape)
    expected = sum(model.context[np.array(before)[:, k]] * model.distance[k] for k in range(CONTEXT))
    assert model.predict(running[:-1])[places - CONTEXT] == pytest.approx(expected, abs=1e-5)

    # Every word is learned once, from its own context, and each part of a step's gradient reaches the right vector.
    trainer, learned, start = Trainer(model.copy()), [], model.copy()
    contrast = lambda vectors, bias, low, high, predicted, own: learned.append(predicted) or np.full_like(predicted, float(vectors == "group_target"))
    monkeypatch.setattr(trainer, "_contrast", contrast)
    stretches = text_stretches(running, 50)
    assert stretches.size < 1.5 * len(running)
    trainer.learn(stretches)
    assert np.sort(learned[0], axis=0) == pytest.approx(np.sort(expected, axis=0), abs=1e-5)
    slope = np.zeros_like(start.context)
    for k in range(CONTEXT):
        np.add.at(slope, np.array(before)[:, k], start.distance[k])
    assert trainer.model.context == pytest.approx(start.context - trainer.rate * slope / np.sqrt(1 + slope**2), abs=1e-4)


def test_words_are_found_by_digest():
    rng = np.random.default_rng(10)
    digests = np.unique(np.r_[rng.integers(0, 2**64, 3000, np.uint64), np.uint64([0, 5, 2**64 - 1])])
    for first in (0, 1):
        vocabulary = Vocabulary(digests[first::2], *[np.zeros(0)] * 3, 0, 0, 0.0)
        at, own = vocabulary.find(digests)
        assert own.tolist() == [k % 2 == first for k in range(len(digests))]
        assert at[own].tolist() == list(range(len(digests[first::2])))


def test_noise_follows_the_shares():
    shares = np.array([0.5, 0.3, 0.15, 0.05])
    trainer = Trainer(start_model(np.array([0.5, 0.5])), noise=40)
    drawn = [trainer.draw(np.log(shares)) for _ in range(50)]
    assert sum(np.bincount(k, n, 4) for k, n in drawn) / 2000 == pytest.approx(shares, abs=0.01)


def test_more_text_gives_more_words_vectors(spark):
    found = [build_vocabulary(spark.range(n).selectExpr("id AS digest", "20L AS count"), known=100) for n in (500, 50_000)]
    assert [int((v.entries > 0).sum()) for v in found] == [500, 5000]


def test_rarer_words_are_told_apart(spark):
    rng = np.random.default_rng(6)
    # Made-up texts in which each of 600 equally frequent words is always followed by its own partner.
    texts = [" ".join(f"a{w} b{w % 20}" for w in rng.integers(0, 600, 100)) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    held = score_texts(docs, F.col("doc_id") % 10 != 0).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.8 * held[1]


def test_model_beats_word_counts_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    # Two made-up languages: the words so far tell which one comes next.
    texts = [" ".join(f"{'xy'[k % 2]}{w}" for w in rng.zipf(1.6, 80) % 40) for k in range(600)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(600, None), (601, ""), (600, "x1 unseen")], "doc_id long, text string")
    for known in (1000, 10):
        rows = score_texts(docs, F.col("doc_id") % 10 != 0, known=known, entries=min(known, 60)).collect()
        assert len(rows) == 603
        held = [r for r in rows if r.held_out and r.n_tokens > 10]
        assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)
        words = [w for k, t in enumerate(texts) if k % 10 for w in [*t.split(), ""]] + [""]
        counts = {w: words.count(w) for w in set(words)}
        mass = len(words) + 0.1 * (len(counts) + 1)
        for r in rows[:50]:
            if r.doc_id < 600:
                own = [counts.get(w, 0) for w in [*texts[r.doc_id].split(), ""]]
                assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c > 0 for c in own), len(words))
                assert r.base_score == pytest.approx(sum(np.log10((c + 0.1) / mass) for c in own))


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    vectors = np.float32(centres[rng.integers(0, 30, 3000)] + 0.4 * rng.standard_normal((3000, 16)))
    vectors[1000:1400] = vectors[1000]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None, *[1.0] * 15]), (None, [1.0] * 16), (5004, [float("inf")] * 16)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, part_rows=200).toPandas()
    met = 0
    exact = vectors.astype(np.float64)
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = np.round(exact @ exact[query], 9)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own.score, exact[own.vec_id] @ exact[query])
        met += len(set(best) & set(own.vec_id))
    assert found.query_id.nunique() == 150
    assert met >= 0.9 * 150 * 20


def test_a_very_long_vector_does_not_blur_the_others(spark):
    rows = [(k, [1.0, k / 100]) for k in range(1, 60)] + [(100, [0.0, 1.0]), (101, [0.0, -1e14])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") == 100, recall=1.0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(59, 39, -1))


def test_few_vectors_have_few_neighbours(spark):
    rows = [(20, [1.0, 0.0]), (1, [1.0, 0.0]), (0, [0.5, 0.0]), (3, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 20), (20, 1), (20, 0)]
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
