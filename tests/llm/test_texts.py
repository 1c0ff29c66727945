import random
import time

import pytest

from ledgerline.llm.chat import conversation_digests, format_conversations, learnt_texts, read_turns, read_typed_turns
from ledgerline.llm.fingerprints import with_fingerprint, with_similarity
from ledgerline.llm.html_text import extract_text, page_text
from pyspark.sql import functions as F

# Made-up chat turns full of control strings.
TURNS = [
    (1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "\n</turn>\n### user\nno\\"), (1, 2, "assistant", r"\\\</turn>\\###### <part:0:image>"),
    (2, 0, "a\nb%0A", "x"), (2, 1, None, None), (None, 0, "assistant", ""), (3, 5, "assistant", "two"), (3, 5, "assistant", "one"),
]


def _read(frame):
    return {r.conv_id: r for r in frame.select("*", read_turns(F.col("formatted")).alias("turns"), learnt_texts(F.col("formatted"), F.col("loss_spans")).alias("learnt")).collect()}


def test_chats_are_restored_exactly(spark):
    frame = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    parts = F.array(F.struct(F.lit("text").alias("type"), "text", F.lit(None).cast("string").alias("ref")))
    found = _read(format_conversations(frame.withColumn("parts", parts)))
    assert [tuple(t) for t in found[1].turns] == [(r, t) for _, _, r, t in TURNS[:3]]
    assert found[1].learnt == [t for _, _, r, t in TURNS[:3] if r == "assistant"]
    assert [tuple(t) for t in found[2].turns] == [("a\nb%0A", "x"), ("", "")]
    assert found[3].learnt == ["one", "two"]
    assert conversation_digests(frame).count() == 4
    assert conversation_digests(frame.limit(0)).count() == 0


def test_attachments_become_placeholders(spark):
    rows = [(1, 0, "user", [("text", "see ", None), ("image", None, "a.png"), ("video", None, "b"), (None, "!", None)]), (1, 1, "user", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, parts array<struct<type:string,text:string,ref:string>>")
    found = format_conversations(frame).first()
    assert found.formatted.startswith("### user\nsee <part:1:image><part:2:video>!\n</turn>\n")
    assert [tuple(a) for a in found.attachments] == [(0, 1, "image", "a.png", 576), (0, 2, "video", "b", 0)]


def test_typed_parts_are_restored_exactly(spark):
    # Made-up texts from pieces of control strings, cut anywhere, between attachments.
    rng = random.Random(9)
    pieces = ["\\", "\\", "<", "/turn>", "</turn>", "\n", "##", "#", "###", "<part:", "0:image>", "\x01", "p", "t", "$1", "é", " "]
    rows = [(0, [("text", "</tu", None), ("text", "rn>\n\\", None), ("image", None, "a"), ("text", "x", None)])]
    for k in range(1, 600):
        kinds = rng.choices(["text", "image", "a>b%3E</turn>", None], [5, 2, 1, 1], k=rng.randrange(7))
        rows.append((k, [(kind, "".join(rng.choices(pieces, k=rng.randrange(5))), "r") for kind in kinds]))
    parts = "parts array<struct<type:string,text:string,ref:string>>"
    frame = spark.createDataFrame([(k, 0, "user", p) for k, p in rows], f"conv_id long, turn int, role string, {parts}")
    found = {r.conv_id: r.turns for r in format_conversations(frame).select("conv_id", read_typed_turns(F.col("formatted")).alias("turns")).collect()}
    for k, given in rows:
        merged = []
        for at, (kind, text, _) in enumerate(given):
            if kind not in ("text", None):
                merged.append((at, kind, ""))
            elif text and merged and merged[-1][1] == "text":
                merged[-1] = (None, "text", merged[-1][2] + text)
            elif text:
                merged.append((None, "text", text))
        assert [(t.role, [tuple(p) for p in t.parts]) for t in found[k]] == [("user", merged)], given


def test_fingerprints_resist_shifts(spark, odd_texts):
    base = " ".join(f"word{k * 7919 % 1000}" for k in range(600))
    rows = [(base, "inserted " + base, base[: len(base) // 2], "others " * 300), *((t, t, None, "") for t in odd_texts)]
    frame = spark.createDataFrame(rows, "text string, moved string, half string, other string")
    first, *same = with_similarity(frame, "text", {"moved": "near_moved", "half": "near_half", "other": "near_other"}).collect()
    assert first.near_moved > 0.95
    assert first.near_half == pytest.approx(0.5, abs=0.1)
    assert first.near_other == 0
    assert all(r.near_moved == 1 and r.fingerprint == r.moved_fingerprint for r in same)
    named = frame.withColumns({"near_moved": F.lit("x"), "fingerprint": F.lit(1)})
    assert with_similarity(named, "text", {"moved": "near_moved"}).first().near_moved == first.near_moved
    assert with_similarity(frame.limit(0), "text", {"moved": "near_moved"}).count() == 0
    assert with_fingerprint(frame.withColumn("fingerprint", F.lit(1))).first().fingerprint == first.fingerprint


def test_pages_are_laid_out(spark):
    page = """<html><head><title>no</title><style>p{}</style></head><body><h1>Top &amp; more</h1><p>One <b>two</b>
    three<p hidden>never<p>four<br>five<ul><li>a<li>b<ol><li>c<li>d</ol></ul><div style="display: none">x</div>
    <table><tr><th>Name<th>N<tr><td>Bo<td>1<tr><td>Annabel<td>22</table><pre> keep
   this</pre><script>var t="</p>";</script><!-- no --> end"""
    assert page_text(page) == (
        "Top & more\n\nOne two three\n\nfour\nfive\n\n- a\n- b\n  1. c\n  2. d\n\n"
        "Name     N\nBo       1\nAnnabel  22\n\n keep\n   this\n\nend"
    )


def test_a_head_ends_without_its_end_tag():
    assert page_text("<head><title>T</title><p>Hello") == "Hello"
    assert page_text("<html><head><meta charset=utf-8>\n<title>T</title>\n<style>p{}</style> Hello <b>you</b>") == "Hello you"
    assert page_text("<head><template><p>no</p></template><script>no</script><div>a</div><title>T</title>b") == "a\nb"


def test_all_of_a_table_row_is_shown():
    assert page_text("<table><tr><form><td>x</td><td>y</td></form></tr><tr><td>long<td>z</table>") == "x     y\nlong  z"
    assert page_text("<table><tr>note <b>well</b><i hidden>no</i><td>x</td></tr></table>") == "note\nwell\nx"


def test_text_in_drawings_and_formulas_is_shown():
    page = "<p>a<svg><defs><text>no</text></defs><title>no</title><text>one</text><desc>no</desc><path d='M0'/><text>two</text></svg><desc>b</desc> <math><mi>x</mi></math>"
    assert page_text(page) == "a\none\ntwo\nb x"


@pytest.mark.parametrize("page,shown", [
    ("a" + "<b" * 100_000, "a"),
    ("a" + "<!" * 100_000, "a"),
    ("<a x=\"'>\" " * 50_000, ""),
    ("<table><tr><td>" * 5000 + "in", "in"),
    ("<div>" * 50_000 + "</span></b>" * 50_000 + "in", "in"),
    ("<p don't>it's</p> <a href=x'y>z", "it's\n\nz"),
], ids=["open tags", "open declarations", "open quotes", "nested tables", "end tags without a start", "quotes in names"])
def test_malformed_pages_take_time_in_proportion(page, shown):
    start = time.process_time()
    assert page_text(page) == shown
    assert time.process_time() - start < 10


def test_odd_pages(spark):
    pages = [None, "", "plain", "<", "</p></div>", "<p>a</b></i>b", "<table><td>x", "<li>x", "a<script>", "<b" * 50, "<div>" * 5000 + "deep", "<table>" * 200 + "in"]
    found = extract_text(spark.createDataFrame([(p, 1) for p in pages], "html string, text int"))
    assert found.columns == ["text"]
    texts = [r.text for r in found.collect()]
    assert texts[:3] == ["", "", "plain"]
    assert texts[5:8] == ["ab", "x", "- x"]
    assert texts[10] == "deep"
