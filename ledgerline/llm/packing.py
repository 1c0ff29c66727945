"""Packing documents into training sequences of a fixed length.

Documents keep their order.  Where to cut is chosen by dynamic programming over document ends, sentence
ends and, in sentences longer than a sequence, forced cuts: the total of padding and of a penalty for every
cut inside a document is as small as possible.  The best start of a sequence that ends at a given cut lies in
a sliding window, so a monotone queue finds it and the whole choice takes linear time.
"""

from __future__ import annotations

import functools
import json
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

_MAX_WORDS = 900_000
# Small letters a to z and ß to ÿ in UTF-8: a word of them is never changed or split before its merges, whatever mark follows it.
_SIMPLE = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])++").fullmatch
# Such a word and the ASCII marks at its end, which are a match of their own.
_MARKED = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])++)([!-/:-@\[-`{-~]++)").fullmatch
#: Penalties in tokens of padding: a cut between sentences, and one inside a sentence.
SENTENCE_CUT, FORCED_CUT = 6, 48


class WordTokenizer:
    """A tokenizer file's ids for whole texts, remembering the ids of words.

    For vocabularies that drop white space and never join characters across it: each run of other
    characters then has ids of its own, whatever stands around it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        settings = json.loads(self.tokenizer.to_str())
        vocabulary, suffix = settings["model"]["vocab"], settings["model"].get("end_of_word_suffix")
        ends = (i for t, i in vocabulary.items() if t.removesuffix("</w>")[-1:] in (".", "!", "?"))
        self.sentence_ends = np.array(sorted(ends), np.uint32)
        # Which tokens end a word, where the vocabulary tells.
        self.word_ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_ends[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        # The same merges without the steps that leave a simple word as it is.
        settings |= {"normalizer": None, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}}
        self.merges = Tokenizer.from_str(json.dumps(settings))
        self.words: dict[bytes, bytes] = {}

    def _learn(self, new: set[bytes]) -> None:
        marked = {w: found.groups() for w in new if (found := _MARKED(w))}
        unknown = {part for parts in marked.values() for part in parts} | (new - marked.keys())
        unknown -= self.words.keys()
        simple = [w for w in unknown if _SIMPLE(w)]
        for coder, words in ((self.merges, simple), (self.tokenizer, list(unknown.difference(simple)))):
            for k in range(0, len(words), 5000):
                part = words[k : k + 5000]
                ids, ends = self._ids([w.decode() for w in part], coder, one_match=coder is self.merges)
                self.words.update((w, ids[a:b]) for w, a, b in zip(part, ends, ends[1:]))
        for w, (word, marks) in marked.items():
            self.words[w] = self.words[word] + self.words[marks]

    def _ids(self, words: list[str], coder, one_match: bool) -> tuple[bytes, list[int]]:
        """Ids of all words, and the offsets of each word in them.  ``one_match``: no word is split before its merges."""
        if one_match:
            # Without tracking where each token came from; the last token of a word shows its end.
            ids = np.array(coder.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.word_ends[ids]) + 1
            if len(ends) == len(words):
                return ids.tobytes(), [0, *(4 * ends).tolist()]
        encoded = coder.encode(words, is_pretokenized=True, add_special_tokens=False)
        ends = 4 * np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(words) + 1))
        return np.array(encoded.ids, "<u4").tobytes(), ends.tolist()

    @staticmethod
    def _split(text: str | None) -> list[bytes]:
        data = (text or "").encode()
        # An accent of its own, which starts with one of these bytes, may join a capital letter but not the small one.
        return (data if b"\xcc" in data or b"\xcd" in data else data.lower()).split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        if len(self.words) > _MAX_WORDS:
            self.words.clear()
        split = [self._split(t) for t in texts]
        found = [list(map(self.words.get, words)) for words in split]
        missing = [[k for k, i in enumerate(ids) if i is None] if None in ids else [] for ids in found]
        if new := {words[k] for words, places in zip(split, missing) for k in places}:
            self._learn(new)
        for words, ids, places in zip(split, found, missing):
            for k in places:
                ids[k] = self.words[words[k]]
        return [b"".join(ids) for ids in found]


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def best_cuts(positions: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Positions of the cheapest cuts, the first and the last position included.

    ``positions`` rise from 0, at most ``length`` apart; a cut at one of them costs its penalty, and a
    sequence shorter than ``length`` costs its padding.
    """
    at, cost = positions.tolist(), penalties.tolist()
    best, back = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (best + position, index), rising in both
    for j in range(1, len(at)):
        p = at[j]
        while p - at[queue[0][1]] > length:
            queue.popleft()
        value, i = queue[0]
        back[j] = i
        best[j] = value = value + length - p + cost[j]
        value += p
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return [0, *reversed(cuts)]


def tail_lengths(size: int, length: int) -> list[int]:
    """Lengths of the sequences that hold the last ``size`` tokens.

    Sequences of a power of two need no padding, so the rest is cut into such where that costs less than padding it.
    """
    powers = [1 << k for k in range(size.bit_length() - 1, -1, -1) if size >> k & 1]
    return powers if size < length and (len(powers) - 1) * FORCED_CUT < length - size else [size]


def cut_candidates(tokens: np.ndarray, ends: np.ndarray, sentence_ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``tokens`` may be cut, and the penalty of each: document ends (``ends``), sentence ends, forced cuts."""
    ends_sentence = np.zeros(max(tokens.max(initial=0), sentence_ends.max(initial=0)) + 1, bool)
    ends_sentence[sentence_ends] = True
    cut = np.zeros(len(tokens) + 1, bool)
    cut[1:] = ends_sentence[tokens]
    cut[ends] = cut[0] = cut[-1] = True
    found = np.flatnonzero(cut)
    gaps = np.diff(found)
    forced = [np.arange(found[k] + length, found[k + 1], length) for k in np.flatnonzero(gaps > length)]
    positions = np.union1d(found, np.concatenate(forced)) if forced else found
    penalties = np.full(len(positions), SENTENCE_CUT)
    if forced:
        penalties[np.isin(positions, np.concatenate(forced))] = FORCED_CUT
    penalties[np.isin(positions, ends)] = 0
    return positions, penalties


PIECE_FIELDS = [
    StructField("start", LongType()), StructField("length", LongType()), StructField("tokens", BinaryType()),
    StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()), StructField("offset", LongType()),
]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", length: int = 4096,
    end_token: int = 2, buffer_tokens: int = 2_000_000,
) -> DataFrame:
    """Tokenize every document, add ``end_token``, and pack all tokens into sequences of at most ``length``.

    Returns one row per piece of a document: its id, where the piece starts in the document, its length and
    ``tokens`` (little-endian unsigned 32-bit integers), the document's token count, and the sequence and offset
    that it lies at.  An empty or null text is a document of the end token alone; repeated rows are packed each.

    Every task packs the rows it reads, in their order, ``buffer_tokens`` at a time, so nothing is shuffled; the
    sequence that a buffer ends in is begun anew with the next one, and only a task's last sequences are short.
    """
    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), *PIECE_FIELDS])

    def packed(batches):
        words = _tokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        end = np.array([end_token], "<u4").tobytes()
        held: list[tuple[object, int, int, bytes]] = []  # id, tokens before these, tokens of the document, its tokens
        size = 0

        def pieces(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, size, sequence
            data = b"".join([h[3] for h in held])
            ends = np.cumsum([len(h[3]) // 4 for h in held])
            tokens = np.frombuffer(data, "<u4")
            cuts = best_cuts(*cut_candidates(tokens, ends, words.sentence_ends, length), length)
            if last:
                cuts = [*cuts[:-1], *(cuts[-2] + np.cumsum(tail_lengths(cuts[-1] - cuts[-2], length))).tolist()]
            else:
                cuts.pop()
            bounds = np.union1d(cuts, ends[ends <= cuts[-1]])
            begin, stop = bounds[:-1], bounds[1:]
            doc = np.searchsorted(ends, begin, side="right")
            inside = np.searchsorted(cuts, begin, side="right") - 1
            before = np.array([h[1] for h in held], np.int64)[doc] + begin - np.r_[0, ends][doc]
            yield pa.record_batch(
                [
                    pa.array([held[d][0] for d in doc], schema_id), pa.array(before), pa.array(stop - begin),
                    pa.array([data[4 * a : 4 * b] for a, b in zip(begin.tolist(), stop.tolist())], pa.binary()),
                    pa.array([held[d][2] for d in doc], pa.int64()), pa.array(sequence + inside), pa.array(begin - np.array(cuts)[inside]),
                ],
                names=schema.names,
            )
            sequence += len(cuts) - 1
            rest, done = [], int(cuts[-1])
            for k in range(int(np.searchsorted(ends, done, side="right")), len(held)):
                name, skipped, total, own = held[k]
                cut = max(0, done - (int(ends[k]) - len(own) // 4))
                rest.append((name, skipped + cut, total, own[4 * cut :]))
            held, size = rest, len(tokens) - done

        schema_id = None
        for batch in batches:
            schema_id = batch.schema.field(0).type
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                for name, ids in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist())):
                    ids += end
                    held.append((name, 0, len(ids) // 4, ids))
                    size += len(ids) // 4
                if size >= buffer_tokens:
                    yield from pieces(last=False)
        if held:
            yield from pieces(last=True)

    return docs.select(doc_id, text).mapInArrow(packed, schema)
