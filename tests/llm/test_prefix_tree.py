"""The tree of shared beginnings against one built in plain Python; the turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from ledgerflow.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations):
    """Nodes of {conv_id: turns} as rows in the order of the operator's columns."""
    members, children, below, rows = defaultdict(list), defaultdict(list), {}, []
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, saved + sum(below[c][1] for c in children[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                     *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_nodes_equal_a_plain_tree(spark):
    dice = random.Random(5)
    made = {c: tuple((dice.choice(["user", ""]), dice.choice(["a b", "a  b", "", "x"])) for _ in range(dice.randint(0, 5)))
            for c in [*range(-3, 60), *range(2990, 3010)]}
    made |= {c: (("user", "the same words"),) * 2 for c in range(900, 2200)}
    rows = [(c, None if i == 0 else i, role or None, text or None, "") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    dice.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in made] + [(None,)], "conv_id long")
    assert sorted(map(tuple, prefix_tree(turns, ids).collect()), key=str) == expected(made)


def test_repeated_turns_null_ids_and_no_rows(spark):
    rows = [(1, 0, "user", "hi", ""), (1, 0, "user", "hi", ""), (None, 0, "user", "nobody's", "")]
    got = sorted(map(tuple, prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == expected({1: (("user", "hi"),) * 2})
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_role_and_text_are_told_apart(spark):
    rows = [(1, 0, "a", "b", ""), (2, 0, "ab", "", ""), (3, 0, "", "ab", "")]
    assert prefix_tree(spark.createDataFrame(rows, SCHEMA)).count() == 4
