"""The tree of shared beginnings against a plain version.  All turns are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from pitwall.llm import conversations


def plain(turns):
    found = defaultdict(list)
    for conv, position, role, text in turns:
        if conv is not None:
            found[conv] += [] if position is None else [(position, role or "", text or "")]
    whole = {c: [t[1:] for t in sorted(own)] for c, own in found.items()}
    members = defaultdict(list)
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members[tuple(whole[conv][:depth])].append(conv)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return {(own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in own if len(whole[c]) == len(node)).encode()).hexdigest())
            for node, own in members.items()}


@pytest.fixture(scope="module")
def turns():
    pick = random.Random(4)
    rows = []
    for conv in range(300):
        rows += [(conv, 10 * i, "user" if i % 2 else None, pick.choice(["yes", "nö", None, f"only {conv}"])) for i in range(pick.randint(0, 6))]
        rows.append((conv, None, "not a turn", "x"))
    # A null id, two equal positions, a repeated turn and one long conversation.
    rows += [(None, 1, "user", "yes"), (400, 1, "b", "x"), (400, 1, "a", "y"), (400, 1, "a", "y")]
    return rows + [(401, i, "user", "yes") for i in range(200)]


@pytest.mark.parametrize("cells", [1 << 16, 1])
def test_equals_a_tree_built_in_memory(spark, turns, cells, monkeypatch):
    """Also with a sketch so small that nothing is proven to be alone."""
    monkeypatch.setattr(conversations, "BLOCK", cells)
    monkeypatch.setattr(conversations, "MAX_CELLS", cells)
    monkeypatch.setattr(conversations, "ID_RUN", 3)
    table = spark.createDataFrame([(*t, "a clash") for t in turns], "conv_id long, position int, role string, text string, depth string")
    got = [tuple(r) for r in conversations.prefix_tree(table.repartition(5)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(turns)


def test_conversations_without_turns_and_empty_table(spark):
    schema = "conv_id long, position int, role string, text string"
    got = conversations.prefix_tree(spark.createDataFrame([(7, None, None, None), (3, None, None, None)], schema)).collect()
    assert [tuple(r) for r in got] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]
    assert conversations.prefix_tree(spark.createDataFrame([], schema)).count() == 0
