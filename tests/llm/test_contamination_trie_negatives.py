"""Winnowing, the prefix trie and hard negatives against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankwise.llm import hard_negatives, prefix_trie, winnowing

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def some_words(seed: int, count: int, of: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(of)}" for _ in range(count))


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_comparing_all_windows(spark):
    items = [(n, some_words(n, 40)) for n in range(12)]
    items += [(20, "Three short words"), (21, "éclair"), (22, None), (23, " -- "), (None, some_words(31, 15)), (24, items[0][1])]
    texts = [None, "", "...", "three SHORT words", "three short", "Éclair éclair", some_words(3, 9), some_words(900, 9000)]
    texts += [f"{some_words(50 + n, 30)} {' '.join(items[n % 12][1].split()[n : n + 5 + n])}! {some_words(70 + n, 8)}" for n in range(30)]
    texts += [items[1][1] + ", " + items[2][1].upper(), items[1][1] + ", " + items[2][1].upper(), some_words(31, 15)]
    docs = [(n if n != 9 else None, t, "clash") for n, t in enumerate(texts)]
    docs += docs[10:11]
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = plain_words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add("" if item is None else str(item))
    want = []
    for doc, text, _ in docs:
        words, hit, found = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= owners
        want.append((doc, len(words), len(hit), sorted(found)))
    df = spark.createDataFrame(docs, "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = winnowing.contamination(df, bench).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert winnowing.contamination(df.limit(0), bench).count() == 0
    assert winnowing.contamination(df, bench.limit(0)).filter("n_hit > 0 or size(items) > 0").count() == 0


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for key, members in nodes.items():
        under = [k for k in nodes if k[: len(key)] == key]
        saved = sum((len(nodes[k]) - 1) * len(k[-1][1].split()) for k in under if k)
        leaves = sum(not any(o[:-1] == k and o for o in nodes) for k in under)
        rows.add((members[0], len(key), nodes[key[:-1]][0] if key else None, len(members), sum(o[:-1] == key for o in nodes if o), leaves, saved))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_trie_of_branching_conversations(spark, monkeypatch, seed):
    monkeypatch.setattr(prefix_trie, "SPAN", 7)
    draw = random.Random(seed)
    # Made-up chat turns from a few words, so that conversations share beginnings.
    talks = {c: [(draw.choice(["user", "bot"]), "hi " * draw.randrange(3)) for _ in range(draw.randrange(6))] for c in range(60)}
    talks[7] = [("user", str(n)) for n in range(90)]
    talks |= {100 + n: talks[7][: 3 * n] + [("user", f"fork {n}")] for n in range(20)}
    rows = [(c, None if n == 0 else n, r, t) for c, turns in talks.items() for n, (r, t) in enumerate(turns)]
    rows = [(c, n, r, t or None) for c, n, r, t in rows] + [(None, 1, "user", "lost")]
    turns = prefix_trie.turn_marks(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5))
    convs = spark.createDataFrame([(c,) for c in talks], "conv long")
    nodes, ends = prefix_trie.prefix_trie(turns, convs)
    assert {tuple(r) for r in nodes.collect()} == plain_trie(talks)
    assert {(r["member"], r["depth"]) for r in ends.collect()} == {(c, len(t)) for c, t in talks.items()}


def test_trie_without_turns_or_conversations(spark):
    turns = prefix_trie.turn_marks(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    convs = spark.createDataFrame([(4,), (2,)], "conv long")
    nodes, ends = prefix_trie.prefix_trie(turns, convs)
    assert [tuple(r) for r in nodes.collect()] == [(2, 0, None, 2, 0, 1, 0)] and ends.count() == 2
    assert prefix_trie.prefix_trie(turns, convs.limit(0))[0].count() == 0


@pytest.mark.parametrize("scale", [0.3, 1e6])
def test_hard_negatives_equal_a_full_ranking(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 1, (4, 6))
    rows = [(n, n % 4, (scale * (centres[(n // 3) % 4] + draw.normal(0, 0.6, 6))).tolist()) for n in range(300)]
    rows += [(n, 1, rows[0][2]) for n in (400, 401, 402)] + [(500, 2, [0.0] * 6)]
    odd = [(600, None, rows[0][2]), (601, 1, None), (602, 1, [math.nan] * 6), (603, 1, [None] * 6), (604, 1, []), (None, 1, rows[1][2]), rows[20]]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("clash"))
    got = {tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 20 == 0).collect()}

    values = {i: [math.floor(256 * x) for x in v] for i, _, v in rows}
    label, want = {i: c for i, c, _ in rows}, set()
    for a in (i for i in values if i % 20 == 0):
        clip = lambda x: max(-(2**63 - 1), min(2**63 - 1, x))
        score = {i: clip(sum(x * y for x, y in zip(v, values[a]))) for i, v in values.items()}
        ranked = sorted(values, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if label[i] == label[a] and i != a][:5]:
            near = [i for i in ranked if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            want |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(near[:10])}
    assert got == want and len(want) > 100
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_anchors_and_candidates_do_not_grow_with_the_number_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 4)
    draw = np.random.default_rng(3)
    rows = [(n, n % 2, draw.normal(0, 1, 3).tolist()) for n in range(400)]
    df = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    blocks = hard_negatives.in_blocks(df, 100)
    anchors = df.where("id < 5").withColumn("scores", F.array().cast("array<long>"))
    found = hard_negatives.searched(blocks, 100, anchors, 1, 5, None, None)
    plan = found._jdf.queryExecution().toString()
    assert "Broadcast" not in plan and hard_negatives.STRIPES < 100
    assert found.count() == 25
