"""Context-tree weighting against a version that follows its definition one symbol at a time."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from transitflow.llm import ctw, lm_scoring

END = 0xFF


def steps(text):
    """Context bytes, nearest first, and the byte of each position, with end marks around the text."""
    data = [END] * ctw.DEPTH + [b + 32 if 65 <= b < 91 else b for b in (text or "").encode()] + [END]
    return [(tuple(data[i - 1 : i - 1 - ctw.DEPTH : -1] if i > ctw.DEPTH else data[i - 1 :: -1][: ctw.DEPTH]), data[i]) for i in range(ctw.DEPTH, len(data))]


def brute_force(learned, texts):
    counts = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)
    for text in learned:
        for context, byte in steps(text):
            for k in range(8):
                for depth in range(ctw.DEPTH + 1):
                    counts[context[:depth], k, byte >> (8 - k)][byte >> (7 - k) & 1] += 1
                    if depth:
                        longer[context[: depth - 1], k, byte >> (8 - k)].add(context[:depth])
    own = lambda z, o: math.lgamma(z + 0.5) + math.lgamma(o + 0.5) - math.log(math.pi) - math.lgamma(z + o + 1)
    memory = {}

    def weigh(context, k, decided):
        """Log probability under this context and longer ones, and the weight of stopping here."""
        key = context, k, decided
        if key not in memory:
            here = own(*counts[key])
            if len(context) == ctw.DEPTH:
                memory[key] = here, 1.0
            else:
                below = sum(weigh(c, k, decided)[0] for c in longer[key])
                total = math.log(0.5) + max(here, below) + math.log1p(math.exp(-abs(here - below)))
                memory[key] = total, math.exp(math.log(0.5) + here - total)
        return memory[key]

    def bits(context, byte):
        out = 0.0
        for k in range(8):
            p, mixed, reach = 0.5, 0.0, 1.0
            for depth in range(ctw.DEPTH + 1):
                key = context[:depth], k, byte >> (8 - k)
                if key not in counts:
                    break
                z, o = counts[key]
                estimate, stop = (o + 0.5) / (z + o + 1), weigh(*key)[1]
                p = mixed + reach * estimate
                mixed, reach = mixed + reach * stop * estimate, reach * (1 - stop)
            out += math.log10(p if byte >> (7 - k) & 1 else 1 - p)
        return out

    return [sum(bits(c, b) for c, b in steps(text)) for text in texts]


@pytest.mark.parametrize("frequent, chunk", [(10**6, 10**6), (40, 50)])
def test_scores_follow_the_definition(spark, monkeypatch, frequent, chunk):
    monkeypatch.setattr(ctw, "CHUNK", chunk)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the", "cat", "Sat", "on", "à", "mat"]) for _ in range(rng.randint(1, 12))) for _ in range(30)]
    texts += [None, "", "zebra 日本", "the cat", "the cat"]
    rows = [(i, text, None if i == 3 else i % 3 > 0) for i, text in enumerate(texts)]
    found = lm_scoring.score_texts(spark.createDataFrame(rows, "id int, text string, learn boolean"), "learn", frequent=frequent).collect()
    expected = brute_force([text for _, text, learn in rows if learn], texts)
    assert len(found) == len(rows)
    assert {r.row.id: r.score for r in found} == {i: pytest.approx(score, rel=1e-9) for i, score in enumerate(expected)}


def test_without_learned_texts_every_byte_costs_eight_bits(spark):
    rows = spark.createDataFrame([(1, "abc"), (2, None)], "id int, text string").selectExpr("*", "false AS learn")
    found = {r.row.id: r for r in lm_scoring.score_texts(rows, "learn").collect()}
    assert found[1].score == pytest.approx(-8 * 4 * math.log10(2)) and found[2].score == pytest.approx(-8 * math.log10(2))
    assert found[1].train_tokens == 0 and found[1].n_known == 0
