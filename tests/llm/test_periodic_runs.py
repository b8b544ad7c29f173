"""Periodic runs against a comparison of all stretches; all texts are made up for the test."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlens.llm import periodic_runs


def direct(words):
    """Each run by trying all periods; a period counts where no shorter one covers the same stretch."""
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and not any(all(words[k] == words[k + p] for k in range(i, j + q - p)) for p in range(1, q)):
                out.append((i, j + q - i, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=7), st.integers(1, 9)), max_size=8))
def test_runs_equal_those_of_all_periods(parts):
    words = [w for part, times in parts for w in part * times]
    numbers = np.unique(words, return_inverse=True)[1] if words else np.zeros(0, int)
    assert list(map(tuple, periodic_runs.periodic_runs(numbers).tolist())) == direct(words)


def test_a_grammar_stands_for_its_text():
    rng = random.Random(1)
    words = np.array([rng.randrange(5) for _ in range(700)] + [0] * 300 + [1, 2, 3] * 50)
    words = np.unique(words, return_inverse=True)[1]
    grammar = periodic_runs.re_pair(words)
    left, right = np.concatenate(grammar.left), np.concatenate(grammar.right)

    def expand(symbol):
        return [symbol] if symbol < grammar.words else expand(left[symbol - grammar.words]) + expand(right[symbol - grammar.words])

    assert expand(grammar.words + len(left) - 1) == words.tolist()


def test_texts_lose_all_but_the_first_period(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK_CHECKS", 50)
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(200)]
    texts += ["x " + "a\tb\n" * 9 + " y", "no " * 30_000, "1 2 3 4 5 " * 3, "", None, texts[0], "é" * 100_000, "a b c d " * 4 + "a b c e " * 4]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs.repartition(3)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = direct(words) if len(words) < 1000 else [(0, 30_000, 1)]
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert found[200].collapsed == "x a b y" and len(found) == len(texts)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
