"""The prefix tree, compared with a dictionary of all beginnings. Turns are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

from airspark.llm import turns

TURNS = "conv_id bigint, turn bigint, role string, text string"


def tree(rows, without_turns=()):
    said = defaultdict(list, {c: [] for c in without_turns})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            said[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    said = {c: tuple(t[1:] for t in sorted(s)) for c, s in said.items()}
    members = defaultdict(list)
    for c, s in said.items():
        for depth in range(len(s) + 1):
            members[s[:depth]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, of in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(of) - 1) * len(node[-1][1].split()) if node else 0
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if said[c] == node).encode()).hexdigest()
    return sorted((min(of), len(n), min(members[n[:-1]]) if n else -1, len(of), children[n], leaves[n], saved[n], digest(n)) for n, of in members.items())


def found(table, others=None, **options):
    rows = turns.prefix_tree(turns.number_turns(table), others, **options).fillna(-1, "parent_conv_id").collect()
    return sorted(map(tuple, rows))


def test_bands_add_up_to_whole_subtrees(spark):
    rng = random.Random(3)
    rows = [(c, t, "user" if t % 2 else "assistant", rng.choice(["yes", "no it is", ""])) for c in range(-20, 60) for t in range(rng.choice([1, 3, 6, 20]))]
    assert found(spark.createDataFrame(rows, TURNS), band=3) == tree(rows)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, None, None, None), (1, 5, "user", "Hello there"), (2, 0, "", ""), (2, 0, "user", None), (2, 0, "", "b"), (None, 1, "user", "x")]
    rows += [(3, t, "user", "again and again") for t in [4, 4, 4, 9]] + [(9, 1, "a", "b:c"), (10, 1, "a:b", "c"), (11, 1, "user", "long " * 50_000)]
    table = spark.createDataFrame(rows, TURNS)
    others = spark.createDataFrame([(1,), (7,), (7,), (8,), (None,)], "conv_id bigint")
    assert found(table, others) == tree(rows, [7, 8])
    assert found(table.limit(0)) == []


def test_one_conversation_spreads_over_ranges(spark):
    rows = [(5, t, "user", f"turn {t % 7}") for t in range(3001)] + [(c, 0, "user", "turn 0") for c in range(10, 40)]
    numbered = turns.number_turns(spark.createDataFrame(rows, TURNS).repartition(8))
    places = sorted(r.place for r in numbered.where("conv_id = 5").collect())
    assert places == list(range(1, 3002))
