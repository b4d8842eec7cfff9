"""The prefix tree of conversations against a plain one; all turns are made up for these tests."""

import hashlib

import numpy as np

from userlens.llm import conversation_tries

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, members):
    """Rows of the tree by looking at every prefix of every conversation."""
    talks = {c: [] for c in members}
    for c, _, role, text, _ in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        talks[c].append((role or "", text or ""))
    nodes = {}
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            nodes.setdefault(tuple(talks[c][:d]), []).append(c)
    below = {p: [q for q in nodes if q[:len(p)] == p] for p in nodes}
    leaf = {p: len(below[p]) == 1 for p in nodes}
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return sorted(str((min(cs), len(p), min(nodes[p[:-1]]) if p else None, len(cs), sum(len(q) == len(p) + 1 for q in below[p]),
                       sum(leaf[q] for q in below[p]), sum((len(nodes[q]) - 1) * len(q[-1][1].split()) for q in below[p] if q),
                       digest([c for c in cs if len(talks[c]) == len(p)]))) for p, cs in nodes.items())


def found(rows):
    return sorted(str(tuple(r)) for r in rows)


def test_trie_equals_a_plain_one(spark):
    rng = np.random.default_rng(7)
    turns, texts = [], ["yes", "no no", None, "a  long\tanswer", ""]
    for c in range(160):
        length = int(rng.integers(0, 14))
        talk = [int(rng.random() < 0.25) * int(rng.integers(0, 5)) for _ in range(length)]
        turns += [(c, t if t else None, ("user", "assistant", None)[t % 2 if t != 5 else 2], texts[i], "x") for t, i in enumerate(talk)]
    turns += [(c, t, "user", "the same", "x") for c in range(25_000, 25_040) for t in range(9)]
    turns.append((None, 1, "user", "lost", "x"))
    members = [*range(160), *range(25_000, 25_040)]
    df = spark.createDataFrame(turns, SCHEMA)
    got = conversation_tries.conversation_trie(df, spark.createDataFrame([(m,) for m in [*members, 3]], "conv_id long"))
    assert found(got.collect()) == plain_trie(turns, members)


def test_deep_silent_and_no_conversations(spark):
    turns = [(c, t, "user", f"turn {t}" if t < 60 else f"turn {t} {c}", "x") for c in (5, 6) for t in range(70)]
    df = spark.createDataFrame(turns, SCHEMA)
    assert found(conversation_tries.conversation_trie(df).collect()) == plain_trie(turns, [5, 6])
    silent = spark.createDataFrame([(9,), (4,)], "conv_id long")
    assert found(conversation_tries.conversation_trie(df.limit(0), silent).collect()) == plain_trie([], [4, 9])
    assert conversation_tries.conversation_trie(df.limit(0)).count() == 0
