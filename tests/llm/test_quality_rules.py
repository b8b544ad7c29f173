"""Text signals against a direct count, and quality learned from votes of made-up texts."""

import random
import re
from collections import Counter

import pytest

from cardlens.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_signals_equal_a_direct_count(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab \n\r#é𝒳 \x0b.", k=rng.randint(0, 60))) for _ in range(300)]
    texts += [" ".join(rng.choices("abcd", k=rng.randint(0, 40))) for _ in range(100)]
    texts += [None, "", " \n ", "a", "a b", "a b c", "a a a a", "no " * 50_000, "x" * 200_000, "same\nsame\nsame \n", texts[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r.doc_id: tuple(r[c] for c in columns) for r in quality_rules.text_signals(docs).collect()}
    assert found == {i: direct(t) for i, t in enumerate(texts)}


def test_rules_are_weighed_by_how_often_they_are_right(spark):
    """Invented votes: two rules are nearly always right, one guesses."""
    rng, rows = random.Random(7), []
    for _ in range(4000):
        good = rng.random() < 0.8
        vote = lambda on_good, on_bad: (1 if rng.random() < on_good else -1) if good else (-1 if rng.random() < on_bad else 1)
        abstains = rng.random() < 0.3
        rows.append((vote(0.97, 0.9), 0 if abstains else vote(0.95, 0.8), vote(0.95, 0.85), vote(0.6, 0.4)))
    votes = spark.createDataFrame(rows, "a int, b int, c int, `a guess` int")
    model = quality_rules.fit_rules(votes, votes.columns)
    assert model.good == pytest.approx(0.8, abs=0.03)
    assert list(model.right_on_good.values()) == pytest.approx([0.97, 0.95, 0.95, 0.6], abs=0.03)
    assert list(model.right_on_bad.values()) == pytest.approx([0.9, 0.8, 0.85, 0.4], abs=0.06)


def test_bad_texts_of_several_kinds_are_told_from_prose(spark):
    """Made-up prose with some texts full of symbols and some in capitals without end."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 9)))
    sentence = lambda: " ".join(word() for _ in range(12)) + "."
    prose = ["\n".join(sentence() for _ in range(8)) for _ in range(300)]
    symbols = [t.replace(" ", "### ") for t in prose[:25]]
    loud = ["STOP NOW!! " * 40 for _ in range(25)]
    docs = spark.createDataFrame(list(enumerate(prose + symbols + loud + [""])), "doc_id long, text string")
    judged = {r.doc_id: r.quality for r in quality_rules.judge_quality(docs).collect()}
    assert all((judged[i] >= 0.5) == (i < 300) for i in range(350))
    assert len(judged) == 351 and 0 < judged[350] < 1


def test_no_documents(spark):
    assert quality_rules.judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
