"""Hard negatives, source mixes and conversation repair against plain Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from sitekpi.llm import chat_repair, cover_tree, source_mix

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")


def plain_search(vectors, query, low, high, most, allowed):
    scores = (vectors @ query).astype(int)
    order = np.lexsort([np.arange(len(scores)), -scores])
    return [(int(i), int(scores[i])) for i in order if low <= scores[i] <= high and allowed[i]][:most]


@pytest.mark.parametrize("clusters,most_read", [(0, 1.0), (40, 0.4)])
def test_tree_finds_the_best_rows_and_reads_few_leaves_of_clustered_ones(clusters, most_read):
    rng = np.random.default_rng(clusters)
    vectors = rng.normal(size=(3000, 24))
    if clusters:
        vectors = rng.normal(size=(clusters, 24))[rng.integers(0, clusters, 3000)] + 0.05 * vectors
    vectors = np.floor(200 * vectors / np.linalg.norm(vectors, axis=1)[:, None] * rng.uniform(0.5, 1, (3000, 1)))
    vectors[100:400] = vectors[100]  # a large group of copies
    vectors[5] = 0
    labels = rng.integers(0, 3, 3000)
    asked = np.arange(0, 3000, 50)
    low, high = np.where(asked % 100, -(1 << 62), 50), np.where(asked % 100, 1 << 62, 9000)
    query, row, score, read = cover_tree.search(
        cover_tree.CoverTree(vectors), vectors[asked], low, high, 6, lambda q, r: labels[asked[q]][:, None] == labels[r], np.arange(3000)
    )
    for k, a in enumerate(asked):
        got = sorted(zip(-score[query == k], row[query == k]))
        assert [(r, -s) for s, r in got] == plain_search(vectors, vectors[a], low[k], high[k], 6, labels == labels[a])
    assert read <= most_read * len(asked) * 3000


def test_hard_negatives_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8)], i % 4, "x") for i in range(300)]
    odd = [(900, None, 1, "x"), (1000, [0.1] * 8, None, "x"), (1100, [0.1] * 7 + [None], 1, "x"), (1200, [float("nan")] * 8, 1, "x"), (1300, [float("inf")] * 8, 1, "x"), (None, [9.0] * 8, 1, "x")]
    schema = "vec_id long, embedding array<double>, label int, _row string"
    mine = cover_tree.mine_hard_negatives
    got = sorted(map(tuple, mine(spark.createDataFrame(rows + odd + rows[:1], schema), n_positives=3, n_negatives=4).collect()))
    vectors = np.floor(256 * np.array([r[1] for r in rows]))
    wanted = []
    for a in range(0, 300, 100):
        labels = np.arange(300) % 4
        for p, score in plain_search(vectors, vectors[a], -(1 << 60), 1 << 60, 3, (labels == a % 4) & (np.arange(300) != a)):
            inside = plain_search(vectors, vectors[a], -(-30 * score // 100), 90 * score // 100, 4, labels != a % 4)
            wanted += [(a, p, k + 1, n, score, s) for k, (n, s) in enumerate(inside)]
    assert got == sorted(wanted)
    assert mine(spark.createDataFrame([], schema)).count() == 0


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(0)
    for _ in range(200):
        weights = [rng.choice([0, 1, 1, 2, rng.random() * 50]) for _ in range(rng.randint(1, 6))]
        most, seats = [rng.randint(0, 9) for _ in weights], rng.randint(0, 30)
        held = [0] * len(weights)
        for _ in range(min(seats, sum(m for m, w in zip(most, weights) if w))):
            best = max((w / (2 * h + 1), -i) for i, (w, h) in enumerate(zip(weights, held)) if w and h < most[i])
            held[-best[1]] += 1
        assert source_mix.apportion(seats, weights, most).tolist() == held


def test_targets_share_out_what_small_sources_cannot_give():
    assert source_mix.source_targets([100, 1000, 1000], [5, 2, 1], 1.0, 2).tolist() == [200, pytest.approx(1900 * 2 / 3), pytest.approx(1900 / 3)]
    assert source_mix.source_targets([0, 10], [5, 0], 1.0, 2).tolist() == [0, 0]


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_WORDS", 20_000)  # several shards for a small source
    rng = random.Random(1)
    rows = [(i if i % 9 else None, "word " * rng.randint(0, 400), "abc"[i % 3] if i % 5 else None, 1) for i in range(600)]
    rows += [(7, None, "a", 1), (7, " \n", "zero", 1)] + [(8, "copy " * 50, "a", 1)] * 200
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    mix = source_mix.mix_sources(docs, weights)
    got = mix.collect()
    assert len(got) == len(rows) and sorted(got, key=str) == sorted(source_mix.mix_sources(docs.repartition(7), weights).collect(), key=str)
    assert sorted(got, key=str) != sorted(source_mix.mix_sources(docs, weights, seed=1).collect(), key=str)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        taken = sum(r.repeats * r["size"] + sum(s.end - s.start for s in r.spans) for r in own)
        assert sum(r["size"] for r in own) == own[0].source_size and abs(taken - own[0].target) <= 100
    for r in got:
        assert all(0 <= s.start < s.end <= r["size"] for s in r.spans) and r.repeats + bool(r.spans) <= 2
    assert source_mix.mix_sources(docs.limit(0), weights).count() == 0


def plain_repair(rows):
    """(blank, duplicate, truncated, cost, audit, repaired) by a search in order of cost and edits."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        shown = VISIBLE.findall(text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turn = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(queue)
        if i == len(rows) and state in ("", "a"):
            return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, audit, out
        if (i, state) in done:
            continue
        done.add((i, state))
        heapq.heappush(queue, (cost + 5, audit + "I", i, turn[state][0], (*out, turn[state] + ":")))
        if i == len(rows):
            continue
        _, role, text = rows[i]
        heapq.heappush(queue, (cost + 2, audit + "D", i + 1, state, out))
        if faults[i] not in ("blank", "duplicate"):
            extra = 5 * (faults[i] == "truncated")
            if role[:1] == turn[state][0] or (role[:1], state) == ("s", ""):
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[:1], (*out, f"{role}:{text}")))
            heapq.heappush(queue, (cost + extra + 1, audit + "R", i + 1, turn[state][0], (*out, f"{turn[state]}:{text}")))


def test_conversation_repair(spark):
    # Made-up chat turns, damaged on purpose for this test.
    rng = random.Random(4)
    texts = [None, "", " \n", "Yes.", "No?\n", "Cut off", "é!", "And then", "Fine ... "]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    talks = {c: [(rng.choice([None, *range(5)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for c in range(150)}
    talks[None] = talks[3] + talks[4]
    talks[500] = [(i, "user" if i % 2 else "assistant", f"Part {i}.") for i in range(3000)]
    rows = [(c, *m, 0) for c, ms in talks.items() for m in ms]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, number int")
    numbered = chat_repair.number_messages(messages).cache()
    plans = chat_repair.plan_repairs(numbered).cache()
    repaired = chat_repair.repaired_messages(numbered, plans)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv, []).append(f"{r.role}:{r.text}")
    digests = dict(map(tuple, chat_repair.joined_digests(repaired.selectExpr("conv", "place", "concat(role, ':', text) AS line"), "conv", "place", "line").collect()))
    for p in plans.collect():
        *counts, cost, audit, out = plain_repair(talks[p.conv])
        assert ([p.blank, p.duplicate, p.truncated], p.cost, p.audit) == (counts, cost, audit)
        assert tuple(lines.get(p.conv, ())) == out
        assert not out or digests[p.conv] == hashlib.sha256("\n".join(out).encode()).hexdigest()
        turns = {t for t, *_ in talks[p.conv] if t is not None}
        assert p.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
    assert plans.count() == len(talks)
    assert chat_repair.plan_repairs(chat_repair.number_messages(messages.limit(0))).count() == 0
