import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.llm.conversation_tree import Parentheses, conversation_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def _brute_force(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        waiting = [node]
        while waiting:
            yield (now := waiting.pop())
            waiting += children[now]

    out = []
    for node, convs in members.items():
        subtree = list(below(node))
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), sum(not children[u] for u in subtree),
            sum((len(members[u]) - 1) * len(u[-1][1]) for u in subtree if u), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def _conversations():
    # Made-up turns: many openings in common, one conversation repeated often, some very long ones.
    draw = random.Random(3)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["a", "b", "ça 👩", "", "1:x"]))
    found = {c * 7 - 50: [turn() for _ in range(draw.choice([0, 1, 2, 3, 4, 5, 9]))] for c in range(500)}
    found |= {c + 10_000: found[6 * 7 - 50] for c in range(0, 9000, 13)}
    found |= {90_001: [turn() for _ in range(150)], 90_002: [("user", "b")] * 170, 90_003: [("user", "b")] * 150}
    return found


@pytest.mark.parametrize("partitions", ["1", "17"])
def test_nodes_equal_brute_force(spark, partitions):
    conversations = _conversations()
    rows = [(c, k or None, r or None, t or None, 1) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)] + [(None, 1, "user", "x", 1)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        found = conversation_nodes(spark.createDataFrame(rows, SCHEMA), ids)
        assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
        assert sorted(map(tuple, found.collect()), key=str) == _brute_force(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_nodes(none).collect() == []
    root = conversation_nodes(none, spark.createDataFrame([(4,), (12,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(4, 0, None, 2, 0, 1, 0)]
    assert root[0].ends_sha256 == hashlib.sha256(b"4,12").hexdigest()


def test_closing_parentheses():
    draw = random.Random(1)
    for size in (1, 2, 3, 40, 700):
        signs, waiting, closed = [], [], {}
        opened = 0
        while opened < size or waiting:
            if opened < size and (not waiting or draw.random() < 0.55):
                waiting.append(len(signs))
                signs.append(1)
                opened += 1
            else:
                closed[waiting.pop()] = len(signs)
                signs.append(-1)
        tree = Parentheses(np.array(signs))
        assert tree.find_close(tree.opens).tolist() == [closed[k] for k in sorted(closed)]
