import hashlib
import re
from collections import defaultdict

import pytest

from ledgerline.llm.exact_copies import copy_groups, drop_copies

SCHEMA = "doc_id long, text string, kept string, row long"


def _rows(odd_texts):
    # Made-up rows: every text three times, one of them spaced otherwise, one very common text, a null id and repeated rows.
    texts = [*odd_texts, *[t and t.replace(" ", "\n \t") for t in odd_texts], *odd_texts, *["common  text"] * 60]
    rows = [(len(texts) - k, t, "x", k) for k, t in enumerate(texts)]
    return rows + [(None, "common text", "x", 1), (None, "alone", "x", 1), (None, "alone", "x", 1), rows[0], rows[3]]


def _normal(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


@pytest.mark.parametrize("partitions,bits", [(1, 6), (7, 1), (13, 2)])
def test_groups_equal_brute_force(spark, odd_texts, partitions, bits):
    rows = _rows(odd_texts)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[_normal(text)].append(doc_id)
    found = copy_groups(spark.createDataFrame(rows, SCHEMA).repartition(partitions), fan_in_bits=bits).collect()
    of_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(found) == len(rows)
    assert sorted((str(r.doc_id), r.text_sha256) for r in found) == sorted((str(d), hashlib.sha256(_normal(t).encode()).hexdigest()) for d, t, *_ in rows)
    for r in found:
        ids = of_digest[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(of_digest)


def test_one_row_of_each_text_stays(spark, odd_texts):
    rows = _rows(odd_texts)
    found = drop_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(_normal(r.text) for r in found) == sorted({_normal(t) for _, t, *_ in rows})
    assert found[0].asDict().keys() == {"doc_id", "text", "kept", "row"}


def test_no_documents(spark):
    assert copy_groups(spark.createDataFrame([], SCHEMA)).collect() == []
