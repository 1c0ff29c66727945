"""Byte-level BPE as a finite-state transducer.

The transducer reads the bytes of one split match and writes token ids.  Its states are the tokens of the
vocabulary: an arc reads the bytes of a token that may follow the last one and writes its id.  Arcs are
checked when first met.

Two facts make this work.  Whether one token may follow another depends on these two alone: their joined bytes
must merge back into exactly the two.  And only one path of such arcs leads from the start to any position of a
match, so the first path that reaches its end is its encoding, and no position is visited twice.
"""

from __future__ import annotations

import base64
import codecs
import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ledgerline.llm.columns import small_batches

#: How text is cut before merging, as published with the vocabulary.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words and arcs that one worker remembers.
_MAX_WORDS, _MAX_ARCS = 300_000, 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}


def merge_bytes(piece: bytes, ranks: dict[bytes, int], least: int = 1) -> list[bytes]:
    """The plain rule: join the adjacent pair of lowest rank, leftmost first, until none or only ``least`` parts are left."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > least:
        found = [(ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1)]
        rank, i = min(found)
        if rank == 1 << 60:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Transducer:
    """Encodes the bytes of one split match at a time; arcs are kept once checked."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.ids = {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
        self.tokens = {rank: token for token, rank in ranks.items()} | {-1: b""}
        # Length of the longest token that begins with these one to three bytes.
        self.longest: dict[bytes, int] = {}
        for token in ranks:
            for k in range(1, 4):
                self.longest[token[:k]] = max(len(token), self.longest.get(token[:k], 0))
        self.arcs: dict[int, bool] = {}
        self._halves: dict[bytes, list[bytes]] = {}

    def halves(self, token: bytes) -> list[bytes]:
        """The two parts that the last merge of a token joins; more if its bytes never merge into it."""
        if token not in self._halves:
            self._halves[token] = merge_bytes(token, self.ranks, least=2)
        return self._halves[token]

    def follows(self, a: bytes, b: bytes) -> bool:
        """Whether token ``b`` may come right after token ``a`` (empty: at the start)."""
        if len(self.halves(b)) > 2:
            return False
        # Undo the merges of both tokens, latest first.  Parts that touch must not have merged before their own next merge.
        ranks, limit = self.ranks, 1 << 60
        while a:
            if ranks.get(a + b, limit) < limit:
                return False
            if len(a) > 1 and (len(b) == 1 or ranks[a] > ranks[b]):
                limit, a = ranks[a], self.halves(a)[1]
            elif len(b) > 1:
                limit, b = ranks[b] + 1, self.halves(b)[0]  # of equal ranks the left one merges first
            else:
                break
        return True

    def encode(self, piece: bytes) -> bytes:
        """Ids of a match, as little-endian unsigned 32-bit integers."""
        ranks, arcs, longest = self.ranks, self.arcs, self.longest
        if piece in ranks:
            return self.ids[ranks[piece]]
        if len(arcs) > _MAX_ARCS:
            arcs.clear()
        n, state, at, path = len(piece), -1, 0, []
        end = min(n, longest.get(piece[:3], 2))
        while at < n:
            token = ranks.get(piece[at:end])
            if token is not None:
                arc = state << 32 | token
                if arc not in arcs:
                    arcs[arc] = self.follows(self.tokens[state], self.tokens[token])
                if arcs[arc]:
                    path.append(token)
                    state, at = token, end
                    end = min(n, at + longest.get(piece[at : at + 3], 2))
                    continue
            end -= 1
            while end == at:  # no arc leads on from here: take a shorter token before
                if not path:
                    raise ValueError("the ranks do not describe a byte-level vocabulary")
                end, at = at - 1, at - len(self.tokens[path.pop()])
                state = path[-1] if path else -1
        return b"".join([self.ids[token] for token in path])


class Encoder:
    """Whole texts to ids: splits them, and remembers the ids of words it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer, self.split = Transducer(ranks), regex.compile(pattern)
        self.words: dict[str, bytes] = {}

    def _word(self, text: str) -> bytes:
        """Ids of a text that no cache holds yet: one split match, or several."""
        matches = self.split.findall(text)
        if len(matches) == 1:
            ids = self.transducer.encode(text.encode())
        else:
            ids = b"".join([self.words.get(m) or self._word(m) for m in matches])
        if len(text) <= 64:
            if len(self.words) >= _MAX_WORDS:
                self.words.clear()
            self.words[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        # No match runs on into a space that stands between two other characters, so the text may be cut there.
        if "  " in text or text[-1:] == " ":
            return b"".join([self.words.get(m) or self._word(m) for m in self._safe(text)])
        head, *rest = text.split(" ")
        known = self.words.get
        return b"".join([known(head) or self._word(head), *[known(w) or self._word(w) for w in map(" ".__add__, rest)]])

    def _safe(self, text: str) -> list[str]:
        """Cuts of a text with runs of white space: before a single space that follows a character of another kind."""
        return regex.split(r"(?<=\S)(?= \S)", text)


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(read_ranks(path))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Every row with ``tokens``: the ids of its whole text as little-endian unsigned 32-bit integers.

    A null text is empty and gives no ids.  A column named like ``tokens`` is replaced.  The rank file
    must lie at ``ranks_path`` on every machine.
    """
    docs = docs.drop(tokens) if tokens != text else docs
    at = docs.columns.index(text)

    def encoded(batches):
        encoder = _encoder(ranks_path)
        for batch in small_batches(batches):
            ids = [encoder.encode(t) if t else b"" for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, tokens])

    return docs.mapInArrow(encoded, StructType([*docs.schema.fields, StructField(tokens, BinaryType())]))


def decode_stream(chunks: Iterable[np.ndarray], vocabulary: list[bytes]) -> Iterator[str]:
    """Text of a stream of ids, chunk by chunk.

    Tokens may end inside a character: the UTF-8 state machine holds such bytes back until the rest arrives.
    Bytes that are no UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield machine.decode(b"".join([vocabulary[i] for i in ids.tolist()]))
    yield machine.decode(b"", final=True)


@functools.lru_cache(maxsize=2)
def _vocabulary(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    out = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        out[rank] = token
    return out


def decode_tokens(docs: DataFrame, ranks_path: str, tokens: str = "tokens", text: str = "decoded", chunk: int = 65_536) -> DataFrame:
    """Every row with ``text``: its ids decoded, ``chunk`` ids at a time.  Null tokens give an empty text."""
    docs = docs.drop(text) if tokens != text else docs
    at = docs.columns.index(tokens)

    def decoded(batches):
        vocabulary = _vocabulary(ranks_path)
        for batch in small_batches(batches):
            out = []
            for value in batch.column(at).to_pylist():
                ids = np.frombuffer(value or b"", "<u4")
                out.append("".join(decode_stream((ids[k : k + chunk] for k in range(0, len(ids), chunk)), vocabulary)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], [*batch.schema.names, text])

    return docs.mapInArrow(decoded, StructType([*docs.schema.fields, StructField(text, StringType())]))
