"""The tree of shared beginnings, against a dictionary of all beginnings."""

import hashlib
import random

import pytest

from linesmith.llm import prefixes


def expected(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for beginning, ids in members.items():
        below = [b for b in members if b[:len(beginning)] == beginning]
        leaves = [b for b in below if not any(len(o) == len(b) + 1 and o[:-1] == b for o in below)]
        saved = sum((len(members[b]) - 1) * b[-1][1] for b in below if b)
        ended = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(beginning))
        found.add((min(ids), len(beginning), min(members[beginning[:-1]]) if beginning else None, len(ids),
                   sum(len(b) == len(beginning) + 1 for b in below), len(leaves), saved, hashlib.sha256(ended.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("copies,piece", [(0, 1000), (150, 7)])
def test_nodes_equal_a_dictionary_of_beginnings(many_ranges, monkeypatch, copies, piece):
    monkeypatch.setattr(prefixes, "PIECE_IDS", piece)
    rng, turn = random.Random(copies), lambda number: (number, number % 5)
    conversations = {i: [turn(rng.randint(0, 2)) for _ in range(rng.randint(0, 6))] for i in range(60)}
    conversations |= {1000 - i: [turn(1), turn(2)] for i in range(copies)} | {2000: [turn(k) for k in range(300)]}
    rows = many_ranges.createDataFrame(list(conversations.items()), "conv_id long, turns array<struct<hash:long,words:long>>")
    found = prefixes.prefix_tree(rows.repartition(4))
    assert {tuple(r) for r in found.collect()} == expected(conversations) and found.count() == len(expected(conversations))


def test_turns_in_order_and_odd_rows(spark):
    # Chat turns made up for this test.
    rows = [(1, 2, "user", "b c"), (1, 1, "user", "a"), (1, None, None, None), (2, 1, "us", "era"), (2, 1, "us", "era")]
    turns = {r.conv_id: r.turns for r in prefixes.turn_lists(spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string")).collect()}
    assert [t.words for t in turns[1]] == [0, 1, 2] and len(turns[2]) == 2
    assert turns[2][0].hash != turns[1][1].hash
    assert prefixes.prefix_tree(spark.createDataFrame([], "conv_id long, turns array<struct<hash:long,words:long>>")).count() == 0
