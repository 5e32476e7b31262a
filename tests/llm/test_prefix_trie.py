"""The prefix trie against building it turn by turn.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tally.llm import prefix_trie as module
from tally.llm.prefix_trie import number_turns, prefix_trie


def plain_trie(conversations):
    """The rows of the trie of ``{conv: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(n)).encode()).hexdigest()) for n, m in members.items())


def collected(trie):
    return sorted(tuple(r) for r in trie.fillna(-1, ["parent_conv_id"]).collect())


def table(spark, conversations):
    rows = [(c, i, *t, "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")


def test_long_and_shared_conversations(spark, monkeypatch):
    """Also where conversations and the numbering of turns are cut into chunks."""
    monkeypatch.setattr(module, "CHUNK", 7)
    draw = random.Random(5)
    texts = [("user", "a b"), ("bot", "a b"), ("user", ""), ("user", "c  d e")]
    trunk = draw.choices(texts, k=90)
    conversations = {i: trunk[: draw.randrange(91)] + draw.choices(texts, k=draw.randrange(4)) for i in range(60)}
    conversations |= {100 + i: trunk[:30] for i in range(40)} | {-5: [], 7: []}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(table(spark, conversations), ids, height=3)
    assert collected(got) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, 2, "user", "late"), (1, None, None, None), (1, 2, "bot", "late"), (1, 2, "bot", "late"), (None, 1, "user", "lost"), (2, None, "", ""), (2, 1, "bot", "late")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    conversations = {1: [("", ""), ("bot", "late"), ("bot", "late"), ("user", "late")], 2: [("", ""), ("bot", "late")]}
    numbered = number_turns(turns).orderBy("conv", "position").collect()
    assert [(r.role, r.text) for r in numbered] == conversations[1] + conversations[2]
    assert collected(prefix_trie(turns)) == plain_trie(conversations)
    none = turns.filter(F.lit(False))
    assert prefix_trie(none).count() == 0
    assert collected(prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long"))) == plain_trie({3: [], 4: []})
