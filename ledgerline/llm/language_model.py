"""Log-probabilities of whole texts under a log-bilinear language model.

The model predicts the next word from the words before it: their vectors, each scaled by its distance, add up to
a prediction.  Words lie in groups of similar frequency; the prediction is compared with the vector of every group,
then with the vector of every word in the group.  Both steps give probabilities that add up to one, and their cost
grows only with the square root of the number of words.  Training compares each word with random ones instead.

The number of words with vectors grows with the square root of the training text's length.  All rarer words share
one entry and split its probability by their counts.  Word counts cover the whole training text.  They stay a
distributed table: only the most frequent words are sent to all tasks, and the rest is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import materialized, small_batches, text_blocks
from ledgerline.llm.words import word_digests

END = np.uint64(0x45_4E_44)  # the token after the last word of a text
CONTEXT = 5
_PIECE = 64  # words whose vectors are averaged together
_STRETCH = 16  # words learned in a row; a step of training mixes stretches of many texts
_ROWS = 1024  # predictions compared with words at a time, so that the scores stay in the processor's cache


@dataclass
class LogBilinear:
    """Vectors of the context words and of the predicted words, weights by distance, and biases.

    Entry 0 is every word without an entry of its own; one more context vector stands for the text's beginning.
    Group ``g`` holds the entries from ``starts[g]`` to ``starts[g + 1]``; without ``starts`` there is one group.
    """

    context: np.ndarray
    target: np.ndarray
    distance: np.ndarray
    bias: np.ndarray
    group_target: np.ndarray | None = None
    group_bias: np.ndarray | None = None
    starts: np.ndarray | None = None

    def __post_init__(self) -> None:
        if self.starts is None:
            self.starts = np.array([0, len(self.bias)])
            self.group_target, self.group_bias = np.zeros((1, self.target.shape[1]), np.float32), np.zeros(1, np.float32)

    def copy(self) -> LogBilinear:
        return LogBilinear(*(a.copy() for a in vars(self).values()))

    def predict(self, entries: np.ndarray) -> np.ndarray:
        """The prediction after every entry of a running text that has enough entries before it.

        Neighbouring words share most of their context, so each entry's vector is looked up once.
        """
        reach = len(self.distance)
        out = np.empty((len(entries) - reach + 1, self.context.shape[1]), np.float32)
        for a in range(0, len(out), 4096):
            part = out[a : a + 4096]
            vectors = self.context.take(entries[a : a + len(part) + reach - 1], axis=0)
            np.multiply(vectors[reach - 1 :], self.distance[0], out=part)
            for k in range(1, reach):
                part += vectors[reach - 1 - k : len(vectors) - k] * self.distance[k]
        return out

    def by_group(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int, int]]]:
        """An order of ``word`` by groups, the groups in that order, and for each group of several entries that
        occurs: (first place, end, first entry, end)."""
        order = np.argsort(word)
        cuts = np.searchsorted(word[order], self.starts)
        group = np.repeat(np.arange(len(self.starts) - 1), np.diff(cuts))
        spans = zip(cuts[:-1].tolist(), cuts[1:].tolist(), self.starts[:-1].tolist(), self.starts[1:].tolist())
        return order, group, [s for s in spans if s[1] > s[0] and s[3] > s[2] + 1]

    def log_probabilities(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability after the words ``before`` it, nearest first."""
        reach = len(self.distance)
        return self.log_shares(self.predict(before[:, ::-1].ravel())[::reach], word)

    def log_shares(self, predicted: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability under the prediction for its place."""
        order, group, spans = self.by_group(word)
        found = np.empty(len(word), np.float32)
        own_group = np.empty_like(group)
        own_group[order] = group
        for a in range(0, len(word), _ROWS):
            part = slice(a, a + _ROWS)
            found[part] = _log_share(predicted[part], self.group_target, self.group_bias, own_group[part])
        for first, end, low, high in spans:
            for a in range(first, end, _ROWS):
                part = order[a : min(a + _ROWS, end)]
                found[part] += _log_share(predicted.take(part, axis=0), self.target[low:high], self.bias[low:high], word[part] - low)
        return found


def _exp(scores: np.ndarray) -> np.ndarray:
    """Exponentials, in place."""
    return np.exp(np.clip(scores, -60, 60, out=scores), out=scores)


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(values.shape[1], values.dtype)


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return np.flatnonzero(first)


def _log_share(predicted: np.ndarray, target: np.ndarray, bias: np.ndarray, own: np.ndarray) -> np.ndarray:
    # Biases are logs of factors, which a product with the exponentials applies and adds up at once.
    weights = _exp(predicted @ target.T)
    return np.log(weights[np.arange(len(own)), own] / (weights @ np.exp(bias))) + bias[own]


def start_model(shares: np.ndarray, size: int = 16) -> LogBilinear:
    """An untrained model that gives each entry its share of the training text."""
    rng = np.random.Generator(np.random.PCG64(3))
    n = len(shares)
    # Entry 0 is a group by itself.  The others, most frequent first, are cut where the roots of their shares add up
    # to equal parts, so that frequent words lie in small groups.
    roots = np.cumsum(np.sqrt(shares[1:]))
    groups = int(np.ceil(np.sqrt(n) / 2))
    place = (roots / roots[-1] * groups * (1 - 1e-9)).astype(np.int64) if n > 1 else roots.astype(np.int64)
    starts = np.r_[0, np.unique(place, return_index=True)[1] + 1, n]
    by_group = np.add.reduceat(shares, starts[:-1])
    return LogBilinear(
        (rng.standard_normal((n + 1, size)) * 0.1).astype(np.float32), np.zeros((n, size), np.float32),
        np.full((CONTEXT, size), 1 / CONTEXT, np.float32), np.log(shares / np.repeat(by_group, np.diff(starts))).astype(np.float32),
        np.zeros((len(by_group), size), np.float32), np.log(by_group).astype(np.float32), starts,
    )


class Trainer:
    """Noise-contrastive estimation: the model learns to tell each word of a text from words drawn at random.

    The real word competes with the drawn ones by how much likelier each is as the next word than as noise.  Noise
    comes from the shares that the untrained model gives: groups from all groups, and words from their own group.
    ``noise`` draws serve all tokens of a step.  Every weight has a learning rate of its own.
    """

    def __init__(self, model: LogBilinear, rate: float = 0.2, seed: int = 0, noise: int = 128):
        self.model, self.rate, self.noise = model, rate, noise
        self.rng = np.random.Generator(np.random.PCG64(seed))
        self.squares = {k: np.ones(a.shape, np.float32) for k, a in vars(model).items() if k != "starts"}
        #: Log of each entry's share in the noise of its group, and of each group's share.
        self.shares = {"target": model.bias.copy(), "group_target": model.group_bias.copy()}
        #: Tokens in a step: enough for each group to see some.
        self.batch = max(512, 320 * len(model.group_bias))

    def _update(self, name: str, rows: slice | np.ndarray, gradient: np.ndarray) -> None:
        squares = self.squares[name][rows] + gradient * gradient
        self.squares[name][rows] = squares
        getattr(self.model, name)[rows] -= self.rate * gradient / np.sqrt(squares)

    def draw(self, log_shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entries, how often each was drawn) of ``noise`` draws, evenly spaced over the shares."""
        ends = np.cumsum(np.exp(log_shares))
        draws = np.ceil(ends * (self.noise / ends[-1]) - self.rng.random())  # up to the end of each entry's share
        draws[-1] = self.noise
        draws[1:] -= draws[:-1].copy()
        drawn = np.flatnonzero(draws)
        return drawn, draws[drawn]

    def _contrast(self, vectors: str, bias: str, low: int, high: int, predicted: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Tell ``own`` (sorted) from noise among the entries from ``low`` to ``high``; returns the gradient of ``predicted``."""
        target = getattr(self.model, vectors)[low:high]
        # Likelier than as noise by so much, before the context is known.
        offset = getattr(self.model, bias)[low:high] - self.shares[vectors][low:high]
        drawn, times = self.draw(self.shares[vectors][low:high])
        own_target, drawn_target = target.take(own, axis=0), target.take(drawn, axis=0)
        real = np.exp(np.clip(_row_sums(predicted * own_target) + offset[own], -60, 60))
        weights = np.exp(offset[drawn]) * times.astype(np.float32)
        weighted = drawn_target * weights[:, None]
        of_drawn, of_drawn_bias = np.zeros_like(drawn_target), np.zeros_like(weights)
        to_prediction = np.empty_like(predicted)
        for a in range(0, len(own), _ROWS):
            part = slice(a, a + _ROWS)
            false = _exp(predicted[part] @ drawn_target.T)
            # Chances are ratios to this sum; dividing vectors by it is cheaper than dividing all of ``false``.
            share = 1 / (false @ weights + real[part])
            real[part] = real[part] * share - 1
            of_drawn += false.T @ (predicted[part] * share[:, None])
            of_drawn_bias += share @ false
            to_prediction[part] = (false @ weighted) * share[:, None]
        gradient, of_bias = np.zeros_like(target), np.zeros(high - low, np.float32)
        gradient[drawn], of_bias[drawn] = of_drawn * weights[:, None], of_drawn_bias * weights
        cuts = _run_starts(own)
        gradient[own[cuts]] += np.add.reduceat(real[:, None] * predicted, cuts, axis=0)
        of_bias[own[cuts]] += np.add.reduceat(real, cuts)
        to_prediction += real[:, None] * own_target
        self._update(vectors, slice(low, high), gradient)
        self._update(bias, slice(low, high), of_bias)
        return to_prediction

    def learn(self, stretches: np.ndarray) -> None:
        """Learn all words of some stretches of text, one a row, but for the ``CONTEXT`` entries that lead into each."""
        m = self.model
        entries, is_word = stretches.ravel(), stretches != len(m.bias)
        is_word[:, :CONTEXT] = False
        places = np.flatnonzero(is_word)
        word = entries[places]
        order, group, spans = m.by_group(word)
        word, after = word[order], places[order] - CONTEXT
        predicted = m.predict(entries[:-1]).take(after, axis=0)
        to_prediction = self._contrast("group_target", "group_bias", 0, len(m.group_bias), predicted, group)
        for first, end, low, high in spans:
            to_prediction[first:end] += self._contrast("target", "bias", low, high, predicted[first:end], word[first:end] - low)
        # Back in the order of the text, every entry gets its part of the next predictions at once.
        n = len(entries) - CONTEXT
        at = np.full(n, len(word))
        at[after] = np.arange(len(word))
        back = np.append(to_prediction, np.zeros_like(to_prediction[:1]), axis=0).take(at, axis=0)
        vectors, context = m.context.take(entries, axis=0), np.zeros((len(entries), back.shape[1]), np.float32)
        distance = np.empty_like(m.distance)
        for k in range(CONTEXT):
            near = slice(CONTEXT - 1 - k, CONTEXT - 1 - k + n)
            distance[k] = np.ones(n, np.float32) @ (vectors[near] * back)
            context[near] += back * m.distance[k]
        by_entry = np.argsort(entries)
        seen = entries[by_entry]
        cuts = _run_starts(seen)
        self._update("context", seen[cuts], np.add.reduceat(context.take(by_entry, axis=0), cuts, axis=0))
        self._update("distance", slice(None), distance)


def tokens_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word digests of each text and its end token, in blocks: (first row, digests, offsets)."""
    for first, _, data, offsets in text_blocks(texts):
        digests, at = word_digests(data, offsets)
        yield first, np.insert(digests, at[1:], END), at + np.arange(len(at))


def running_text(entries: np.ndarray, offsets: np.ndarray, beginning: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, each after ``CONTEXT`` times ``beginning``, and the places of their tokens in it."""
    places = np.arange(len(entries)) + np.repeat(np.arange(1, len(offsets)) * CONTEXT, np.diff(offsets))
    out = np.full(len(entries) + CONTEXT * (len(offsets) - 1), beginning, np.int64)
    out[places] = entries
    return out, places


def text_stretches(running: np.ndarray, beginning: int) -> np.ndarray:
    """A running text cut into rows of ``_STRETCH`` entries, each after the ``CONTEXT`` entries before them."""
    rows = -(-(len(running) - CONTEXT) // _STRETCH)
    rest = np.full(rows * _STRETCH + CONTEXT - len(running), beginning)
    return np.lib.stride_tricks.sliding_window_view(np.append(running, rest), CONTEXT + _STRETCH)[::_STRETCH]


@dataclass
class Vocabulary:
    """The most frequent words by digest: counts, and entries in the model (0: none of its own)."""

    digests: np.ndarray
    counts: np.ndarray
    entries: np.ndarray
    shares: np.ndarray
    tokens: int
    words: int
    tail_mass: float

    def find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in the table, whether it is the digest's own)."""
        if not len(self.digests):
            return np.zeros(len(digests), np.int64), np.zeros(len(digests), bool)
        table, shift, starts, longest = self._by_leading_bits
        at = starts.take((digests >> shift).view(np.int64))
        for _ in range(longest):
            at += table.take(at) < digests
        at = np.minimum(at, len(self.digests) - 1)
        return at, self.digests.take(at) == digests

    @cached_property
    def _by_leading_bits(self) -> tuple[np.ndarray, np.uint64, np.ndarray, int]:
        """The digests and an end mark, the shift that leaves the leading bits, where the digests with each of these
        start, and the most that share them: few, as digests are evenly spread."""
        bits = len(self.digests).bit_length() + 2
        shift = np.uint64(64 - bits)
        starts = np.searchsorted(self.digests, np.arange(1 << bits, dtype=np.uint64) << shift)
        longest = int(np.diff(starts, append=len(self.digests)).max())
        return np.append(self.digests, np.uint64(2**64 - 1)), shift, starts, longest


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(digest, count) of every token in all texts."""

    def counted(batches):
        for batch in batches:
            found = [digests for _, digests, _ in tokens_of(batch.column(0))]
            if found:
                digests, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([pa.array(digests.view(np.int64)), pa.array(counts)], names=["digest", "count"])

    return docs.select(text).mapInArrow(counted, "digest long, count long").groupBy("digest").agg(F.sum("count").alias("count"))


def build_vocabulary(counts: DataFrame, known: int, entries: int | None = None) -> Vocabulary:
    """The ``known`` most frequent words, or more if more have entries.

    Without a fixed number, five times the root of the number of tokens have entries.  A word that occurs only once
    has none, so that entry 0 always stands for new words too.
    """
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    if entries is None:
        entries = int(np.ceil(5 * np.sqrt(total[0])))
    top = counts.orderBy(F.desc("count"), "digest").limit(max(known, entries)).toPandas()
    digests, number = top["digest"].to_numpy(np.int64).view(np.uint64), top["count"].to_numpy(np.int64)
    entries = min(entries, int((number > 1).sum()))
    entry = np.where(np.arange(len(top)) < entries, np.arange(len(top)) + 1, 0)
    own = number[:entries]
    # What words without an entry weigh together: their counts, 0.1 for each, and 0.1 for all unknown ones.
    tail = float(total[0] - own.sum() + 0.1 * (total[1] - len(own) + 1))
    shares = np.r_[tail, own + 0.1] / (total[0] + 0.1 * (total[1] + 1))
    order = np.argsort(digests)
    return Vocabulary(digests[order], number[order], entry[order], shares, int(total[0]), int(total[1]), tail)


def train(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> LogBilinear:
    """Train on all texts: every task learns from its own rows, and the models are averaged.

    A word's vectors count in the average as often as the task has seen the word.  They are averaged in pieces, all
    over the cluster; the driver receives each piece once.
    """
    start = start_model(vocabulary.shares)
    n, size = start.target.shape
    pieces = n // _PIECE + 1
    common = ("distance", "group_target", "group_bias")
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, start))
    schema = "piece int, entries binary, seen binary, vectors binary"

    def record(piece: int, entries: np.ndarray, seen: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        values = (entries.astype(np.int64), seen.astype(np.float64), vectors.astype(np.float32))
        return pa.record_batch([pa.array([piece], pa.int32()), *(pa.array([v.tobytes()], pa.binary()) for v in values)], names=["piece", "entries", "seen", "vectors"])

    def learn(batches):
        words, model = shared.value
        model = model.copy()
        trainer = Trainer(model, seed=TaskContext.get().partitionId())
        seen = np.zeros(n + 1)
        for batch in batches:
            for _, digests, offsets in tokens_of(batch.column(0)):
                at, own = words.find(digests)
                entries = np.where(own, words.entries[at], 0) if len(words.entries) else np.zeros(len(digests), np.int64)
                stretches = text_stretches(running_text(entries, offsets, n)[0], n)
                order = trainer.rng.permutation(len(stretches))
                step = -(-len(stretches) * trainer.batch // len(entries))
                for a in range(0, len(order), step):
                    trainer.learn(stretches[order[a : a + step]])
                seen += np.bincount(entries, minlength=n + 1)
                seen[n] += len(offsets) - 1
        if not seen.any():
            return
        yield record(-1, np.zeros(1), seen[:n].sum(keepdims=True), np.concatenate([getattr(model, k).ravel() for k in common]))
        vectors = np.c_[model.context, np.r_[np.c_[model.target, model.bias], np.zeros((1, size + 1), np.float32)]]
        for piece in range(pieces):
            entries = np.arange(piece, n + 1, pieces)
            entries = entries[seen[entries] > 0]
            if len(entries):
                yield record(piece, entries // pieces, seen[entries], vectors[entries])

    def average(batches):
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for piece, *values in zip(*(c.to_pylist() for c in batch.columns)):
                entries, seen, vectors = (np.frombuffer(v, t) for v, t in zip(values, (np.int64, np.float64, np.float32)))
                vectors = vectors.reshape(len(entries), -1)
                if piece not in sums:
                    rows = 1 if piece < 0 else len(range(piece, n + 1, pieces))
                    sums[piece] = np.zeros(rows), np.zeros((rows, vectors.shape[1]))
                sums[piece][0][entries] += seen
                sums[piece][1][entries] += seen[:, None] * vectors
        for piece, (seen, total) in sums.items():
            entries = np.flatnonzero(seen)
            yield record(piece, entries, seen[entries], total[entries] / seen[entries, None])

    model = start.copy()
    for part in docs.select(text).mapInArrow(learn, schema).repartition("piece").mapInArrow(average, schema).select("piece", "entries", "vectors").collect():
        entries, vectors = np.frombuffer(part.entries, np.int64), np.frombuffer(part.vectors, np.float32)
        if part.piece < 0:
            ends = np.cumsum([getattr(model, k).size for k in common])
            for k, values in zip(common, np.split(vectors, ends[:-1])):
                getattr(model, k)[:] = values.reshape(getattr(model, k).shape)
            continue
        entries, vectors = entries * pieces + part.piece, vectors.reshape(len(entries), -1)
        model.context[entries] = vectors[:, :size]
        inside = entries < n
        model.target[entries[inside]], model.bias[entries[inside]] = vectors[inside, size:-1], vectors[inside, -1]
    return model


def score_texts(docs: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text", known: int = 200_000, entries: int | None = None) -> DataFrame:
    """Score every whole text with a model of the texts where ``learn_from`` holds.

    Returns per row: doc_id, held_out, n_tokens (words and one end), n_known (tokens that the training text
    has), train_tokens, ``base_score`` (log10 probability by smoothed counts alone) and ``score`` (by the
    model).  A null text is empty and consists of its end.  Rows with the same id are scored each.

    ``known`` words are sent to every task.  ``entries`` of them have vectors; by default their number grows with
    the training text (see ``build_vocabulary``).
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(~learn_from, F.lit(True)).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    counts = materialized(count_words(training), "word-counts")
    vocabulary = build_vocabulary(counts, known, entries)
    model = train(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def scored(batches):
        words, model = shared.value
        row = TaskContext.get().partitionId() << 36
        for batch in small_batches(batches):
            n = batch.num_rows
            columns = {k: np.zeros(n) for k in ("n_tokens", "n_known", "weights", "tail_weights", "model")}
            rare: list[list[int]] = [[] for _ in range(n)]
            for first, digests, offsets in tokens_of(batch.column(1)):
                at, own = words.find(digests)
                entry = np.where(own, words.entries[at], 0) if len(words.entries) else np.zeros(len(digests), np.int64)
                weight = np.where(own, np.log10(words.counts[at] + 0.1), 0.0) if len(words.entries) else np.zeros(len(digests))
                running, places = running_text(entry, offsets, len(words.shares))
                chance = model.log_shares(model.predict(running[:-1])[places - CONTEXT], entry) / np.log(10)
                sums = lambda v: np.add.reduceat(v, offsets[:-1])
                part = slice(first, first + len(offsets) - 1)
                for k, v in (("n_tokens", np.ones(len(own))), ("n_known", own), ("weights", weight), ("tail_weights", weight * (entry == 0)), ("model", chance - np.log10(words.tail_mass) * (entry == 0))):
                    columns[k][part] = sums(v.astype(np.float64))
                missing = digests.view(np.int64)[~own]
                cuts = np.searchsorted(np.flatnonzero(~own), offsets)
                for k in range(len(offsets) - 1):
                    rare[first + k] = missing[cuts[k] : cuts[k + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), batch.column(0), batch.column(2), *map(pa.array, columns.values()), pa.array(rare, pa.list_(pa.int64()))],
                ["row", "doc_id", "held_out", *columns, "rare"],
            )
            row += n

    kind = docs.schema[doc_id].dataType.simpleString()
    fields = f"row long, doc_id {kind}, held_out boolean, n_tokens double, n_known double, weights double, tail_weights double, model double, rare array<long>"
    first_pass = materialized(rows.mapInArrow(scored, fields), "scored-texts")
    rare = (
        first_pass.select("row", F.explode("rare").alias("digest"))
        .join(counts, "digest", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.1)).alias("rare_weights"), F.count("count").alias("rare_known"))
    )
    mass = float(np.log10(vocabulary.tokens + 0.1 * (vocabulary.words + 1)))
    more = F.coalesce("rare_weights", F.lit(0.0))
    return first_pass.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        (F.col("n_known").cast("long") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("weights") + more - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("tail_weights") + more + F.col("model")).alias("score"),
    )
