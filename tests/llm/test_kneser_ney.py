"""Perplexities under sharded Kneser-Ney counts against the definition of the smoothing."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from transitflow.llm import quality

DEPTH = 3


def steps(text):
    data = [255] * DEPTH + list((text or "").encode()) + [255]
    return [(tuple(reversed(data[i - DEPTH : i])), data[i]) for i in range(DEPTH, len(data))]


def brute_force(learned, texts):
    counts = {DEPTH: Counter(step for text in learned for step in steps(text))}
    for depth in range(DEPTH - 1, -1, -1):
        counts[depth] = Counter((context[:depth], byte) for context, byte in counts[depth + 1])
    taken, follow = {}, {}
    for depth, pairs in counts.items():
        n = Counter(pairs.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
        taken[depth] = [0, 0.5, 0.5, 0.5] if not (n[1] and n[2] and n[3]) else [0] + [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k) for k in (1, 2, 3)]
        follow[depth] = defaultdict(list)
        for (context, _), c in pairs.items():
            follow[depth][context].append(c)

    def probability(context, byte):
        p = 1 / 256
        for depth in range(DEPTH + 1):
            seen = follow[depth].get(context[:depth])
            if seen:
                off = lambda c: min(taken[depth][min(c, 3)], c)
                c = counts[depth][context[:depth], byte]
                p = (c - off(c) + sum(map(off, seen)) * p) / sum(seen)
        return p

    return [2 ** (-sum(math.log2(probability(*s)) for s in steps(text)) / len(steps(text))) for text in texts]


@pytest.mark.parametrize("frequent", [10**6, 30])
def test_perplexities_follow_the_definition(spark, frequent):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["the", "Cat", "sat", "on", "à", "mat."]) for _ in range(rng.randint(1, 15))) for _ in range(40)]
    rows = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    model = quality.learn_quality(rows, spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int"))
    others = [*texts, None, "", "Zebra 日本!", "the Cat"]
    asked = spark.createDataFrame(list(enumerate(others)), "id long, text string")
    found = {r.row.id: r.perplexity[0] for r in quality.perplexities(asked, model, frequent=frequent).collect()}
    assert found == {i: pytest.approx(p, rel=1e-9) for i, p in enumerate(brute_force(texts[:30], others))}
