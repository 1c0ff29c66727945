import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm.bpe import SPLIT_PATTERN, Encoder, Transducer, decode_stream, decode_tokens, encode_texts, merge_bytes, read_ranks
from ledgerline.llm.packing import WordTokenizer, best_cuts, pack_documents, tail_lengths


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def word_tokenizer(tokenizer_dir):
    return WordTokenizer(f"{tokenizer_dir}/word_bpe_49k.json")


@pytest.fixture(scope="module")
def coders(ranks_path):
    ranks = read_ranks(ranks_path)
    return Encoder(ranks), tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("ab  \n\tthedrwsT'é漢1., \x1c"), max_size=40))
def test_ids_equal_plain_merging(coders, text):
    own, known = coders
    assert np.frombuffer(own.encode(text), "<u4").tolist() == known.encode_ordinary(text)


def test_tokens_follow_each_other_as_in_plain_merging(coders):
    transducer = coders[0].transducer
    whole = [t for t in transducer.ranks if merge_bytes(t, transducer.ranks) == [t]]
    split = [(t[:k], t[k:]) for t in whole[::40] for k in range(1, len(t)) if t[:k] in transducer.ranks and t[k:] in transducer.ranks]
    for a, b in [*zip(whole[::23], whole[7::23]), *split]:
        assert transducer.follows(a, b) == (merge_bytes(a + b, transducer.ranks) == [a, b])


def test_new_words_of_known_parts_need_few_new_arcs(ranks_path):
    transducer = Transducer(read_ranks(ranks_path))
    parts = ["th", "on", "re", "ing", "ble", "qu", "ka", "zo"]
    words = ["".join(parts[k // 8**i % 8] for i in range(6)) for k in range(0, 8**6, 97)]
    for word in words[:1500]:
        transducer.encode(word.encode())
    arcs = len(transducer.arcs)
    for word in words[1500:]:
        transducer.encode(word.encode())
    assert len(transducer.arcs) < 1.5 * arcs < 3000


def test_long_matches_are_encoded_whole(coders):
    for text in ("a" * 100_000, "ab" * 50_000 + "c", "=" * 99_999, "漢字" * 20_000):
        assert np.frombuffer(coders[0].encode(text), "<u4").tolist() == coders[1].encode_ordinary(text)


def test_encode_and_decode_whole_texts(spark, ranks_path, coders, odd_texts):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").selectExpr("*", "1 AS tokens", "2 AS decoded")
    rows = decode_tokens(encode_texts(docs, ranks_path), ranks_path).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        text = odd_texts[r.doc_id] or ""
        assert np.frombuffer(r.tokens, "<u4").tolist() == coders[1].encode_ordinary(text)
        assert r.decoded == text


def test_decoding_waits_for_whole_characters(coders):
    ids = np.array(coders[1].encode_ordinary("漢👩‍👧é"))
    vocabulary = [coders[1].decode_single_token_bytes(i) for i in range(coders[1].n_vocab)]
    assert "".join(decode_stream(np.split(ids, len(ids)), vocabulary)) == "漢👩‍👧é"


def test_pieces_cover_every_token_once(spark, tokenizer_dir, odd_texts):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(odd_texts * 3)], "doc_id long, text string").coalesce(2)
    pieces = pack_documents(docs, path, length=256, buffer_tokens=3000).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = [*tokenizer.encode((odd_texts * 3)[doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(own.tokens), "<u4").tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert set(own.doc_tokens) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() <= 256
    sizes = pieces.groupby("sequence_id").length.sum()
    padding = sum(0 if n & (n - 1) == 0 else 256 - n for n in sizes)
    assert padding < 0.1 * sizes.sum()


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("aTHİſßςΣéÉ\u0308\u0331\u0307\u0301\u0958\u212a漢.,'sS1 \n"), max_size=12))
@example("İ. İ, T\u0308 H\u0331, a\u0308. \u0958. ΑΣ. 'S.")
def test_word_ids_equal_those_of_whole_texts(word_tokenizer, text):
    expected = word_tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(word_tokenizer.encode([text, None])[0], "<u4").tolist() == expected


def test_marks_after_a_word_are_learned_once(tokenizer_dir):
    words = WordTokenizer(f"{tokenizer_dir}/word_bpe_49k.json")
    text = "thonnd### übel### élan!!, thonnd' thonnd'! thonnd</w> ab<s> ab=~ übel"
    expected = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode([text])[0], "<u4").tolist() == expected
    assert {b"thonnd", b"###", b"!!,", b"'!"} <= words.words.keys()


def test_packing_of_no_documents(spark, tokenizer_dir):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), f"{tokenizer_dir}/word_bpe_49k.json").count() == 0


@settings(max_examples=200, deadline=None)
@given(steps=st.lists(st.tuples(st.integers(1, 10), st.integers(0, 9)), min_size=1, max_size=9))
def test_cuts_cost_least(steps):
    positions = np.cumsum([0, *(s for s, _ in steps)])
    penalties = np.array([0, *(p for _, p in steps)])

    def cost(cuts):
        return sum(10 - (b - a) for a, b in zip(cuts, cuts[1:])) + sum(penalties[positions.tolist().index(c)] for c in cuts[1:])

    inner = positions[1:-1].tolist()
    every = [[0, *(p for k, p in enumerate(inner) if mask >> k & 1), int(positions[-1])] for mask in range(1 << len(inner))]
    least = min(cost(c) for c in every if all(b - a <= 10 for a, b in zip(c, c[1:])))
    assert cost(best_cuts(positions, penalties, 10)) == least


def test_tails_are_powers_of_two_or_padded():
    assert tail_lengths(4096, 4096) == [4096]
    assert tail_lengths(4095, 4096) == [4095]
    assert tail_lengths(1025, 4096) == [1024, 1]


def test_checksums_are_of_little_endian_ids(spark, tokenizer_dir):
    piece = pack_documents(spark.createDataFrame([(1, "")], "doc_id long, text string"), f"{tokenizer_dir}/word_bpe_49k.json").selectExpr("crc32(tokens) AS crc").first()
    assert piece.crc == zlib.crc32((2).to_bytes(4, "little"))
