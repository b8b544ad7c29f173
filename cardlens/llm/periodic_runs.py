"""Stretches of text in which the same words come again and again, found on a grammar of the text.

Frequent pairs of neighbouring words are replaced by new symbols until no pair
occurs twice (Re-Pair), so text that repeats becomes a few rules.  A run either
lies inside one half of a rule or crosses the border between its halves.  The
second kind is looked for once per rule, however often the text uses it, and
then carried to every place that the rule stands for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: A run has this many words and this many periods at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: Texts are worked on together up to about this many words; a longer text is worked on alone.
BLOCK_WORDS = 200_000
#: Borders and periods compared at once.
BLOCK_CHECKS = 1 << 21


class Blocks:
    """Numbers for the blocks of 1, 2, 4, ... words at each place; equal numbers mean equal blocks."""

    def __init__(self, words: np.ndarray):
        self.n, self.levels = len(words), []
        numbers, length = words, 1
        while True:
            # Places too near the end for a block have a number of their own.
            padded = -np.arange(1, self.n + 2, dtype=np.int64)
            padded[: len(numbers)] = numbers
            self.levels.append(padded)
            if len(numbers) <= length or len(np.unique(numbers)) == len(numbers):
                return
            pairs = numbers[:-length] * np.int64(self.n + 1) + numbers[length:]
            numbers, length = np.unique(pairs, return_inverse=True)[1].astype(np.int64), 2 * length

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the `length` words from a on equal those from b on; length is 1 at least."""
        same = np.zeros(len(a), bool)
        level = np.frexp(length.astype(float))[1] - 1
        for k, names in enumerate(self.levels):
            i = np.nonzero(level == k)[0]
            last = length[i] - (1 << k)
            same[i] = (names[a[i]] == names[b[i]]) & (names[a[i] + last] == names[b[i] + last])
        return same

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from a and b on are the same, or before a and b if `back`."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            step = 1 << k
            x, y = (a - total - step, b - total - step) if back else (a + total, b + total)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) <= self.n)
            same = inside & (self.levels[k][np.where(inside, x, 0)] == self.levels[k][np.where(inside, y, 0)])
            total += np.where(same, step, 0)
        return total


@dataclass
class Grammar:
    """Rules by number: two symbols, the words they stand for, and one place of them.  Symbols below `words` are words."""

    words: int
    left: list[np.ndarray] = field(default_factory=list)
    right: list[np.ndarray] = field(default_factory=list)
    size: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    place: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """New rules, with their symbols."""
        start = len(self.size)
        self.left.append(left)
        self.right.append(right)
        self.size = np.append(self.size, self.length(left) + self.length(right))
        self.place = np.append(self.place, place)
        return self.words + np.arange(start, start + len(left))

    def length(self, symbols: np.ndarray) -> np.ndarray:
        out = np.ones(len(symbols), np.int64)
        out[symbols >= self.words] = self.size[symbols[symbols >= self.words] - self.words]
        return out


def re_pair(words: np.ndarray) -> Grammar:
    """A grammar of `words` (numbers from 0); its last rule stands for all of them.

    Every round replaces, all over the text, the pairs that occur more often
    than those they overlap.  When no pair occurs twice, what is left is
    joined two by two.
    """
    grammar = Grammar(int(words.max()) + 1)
    symbols, places = words.astype(np.int64), np.arange(len(words))
    while len(symbols) > 1:
        pairs = symbols[:-1] * np.int64(grammar.words + len(grammar.size)) + symbols[1:]
        _, pair, count = np.unique(pairs, return_inverse=True, return_counts=True)
        if count.max() < 2:
            break
        rank = np.where(count[pair] > 1, count[pair] * len(count) + pair, -1)
        first = np.append(True, rank[1:] != rank[:-1])
        start = np.nonzero(first)[0]
        value = np.concatenate([[-2], rank[start], [-2]])
        highest = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:]) & (value[1:-1] >= 0)
        stretch = np.cumsum(first) - 1
        # Of a word repeated over and over, every other pair.
        at = np.nonzero(highest[stretch] & ((np.arange(len(rank)) - start[stretch]) % 2 == 0))[0]
        _, one, which = np.unique(pair[at], return_index=True, return_inverse=True)
        new = grammar.add(symbols[at[one]], symbols[at[one] + 1], places[at[one]])
        symbols[at] = new[which]
        symbols, places = np.delete(symbols, at + 1), np.delete(places, at + 1)
    while len(symbols) > 1:
        even = len(symbols) // 2 * 2
        new = grammar.add(symbols[0:even:2], symbols[1:even:2], places[0:even:2])
        symbols, places = np.append(new, symbols[even:]), places[::2]
    return grammar


def _smallest_factors(n: int) -> np.ndarray:
    factors = np.arange(n + 1)
    for p in range(2, int(n**0.5) + 1):
        if factors[p] == p:
            multiples = factors[p * p :: p]
            multiples[multiples == np.arange(p * p, n + 1, p)] = p
    return factors


def crossing_runs(grammar: Grammar, blocks: Blocks, longest: int) -> np.ndarray:
    """Rows of (rule, start in the rule, length, period): runs over the border of each rule's halves.

    A run crosses with two periods at least on one side, so the block next to
    the border must equal the one before it.  A block that itself repeats
    something shorter belongs to the run of that shorter period.
    """
    rules = np.nonzero(grammar.size >= LEAST_WORDS)[0]
    left = np.concatenate(grammar.left)[rules] if len(rules) else rules
    low, high = grammar.place[rules], grammar.place[rules] + grammar.size[rules]
    border = low + grammar.length(left)
    factors = _smallest_factors(longest // LEAST_PERIODS + 1)
    found = [np.zeros((0, 4), np.int64)]
    for side in (-1, 1):
        room = np.minimum((border - low if side < 0 else high - border) // 2, (high - low) // LEAST_PERIODS)
        periods = np.minimum(room, longest // LEAST_PERIODS)
        cuts = np.searchsorted(np.cumsum(periods), np.arange(BLOCK_CHECKS, periods.sum() + BLOCK_CHECKS, BLOCK_CHECKS))
        for part in np.split(np.arange(len(rules)), np.unique(cuts)):
            n = periods[part]
            rule = np.repeat(part, n)
            q = np.arange(len(rule)) - np.repeat(np.cumsum(n) - n, n) + 1
            start = border[rule] - 2 * q if side < 0 else border[rule]
            keep = blocks.equal(start, start + q, q) if len(q) else np.zeros(0, bool)
            rule, q, start, rest = rule[keep], q[keep], start[keep], q[keep]
            while (rest > 1).any():
                shorter = q // factors[rest]
                check = np.nonzero(rest > 1)[0]
                again = np.zeros(len(q), bool)
                again[check] = blocks.equal(start[check], start[check] + shorter[check], (q - shorter)[check])
                rest = np.where(rest > 1, rest // factors[rest], 1)
                rule, q, start, rest = rule[~again], q[~again], start[~again], rest[~again]
            before = np.minimum(blocks.common(start, start + q, back=True), start - low[rule])
            end = np.minimum(start + 2 * q + blocks.common(start + 2 * q, start + q), high[rule])
            start = start - before
            long_ = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
            found.append(np.column_stack([rules[rule], start - low[rule], end - start, q])[long_])
    return np.unique(np.concatenate(found), axis=0)


def derived_runs(grammar: Grammar, runs: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period): the runs of every rule at every place that the rule stands for."""
    if not len(runs):
        return np.zeros((0, 3), np.int64)
    left, right = np.concatenate(grammar.left), np.concatenate(grammar.right)
    first, last = (np.searchsorted(runs[:, 0], np.arange(len(left)), side) for side in ("left", "right"))
    holds = last > first
    end = 0
    for rules in grammar.left:  # A rule uses earlier rounds' rules only.
        new, end = slice(end, end + len(rules)), end + len(rules)
        for half in (left[new], right[new]):
            inner = half >= grammar.words
            holds[new][inner] |= holds[half[inner] - grammar.words]
    rule, place, found = np.array([len(left) - 1]), np.array([0]), []
    while len(rule):
        n = last[rule] - first[rule]
        row = np.repeat(first[rule], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found.append(np.column_stack([np.repeat(place, n) + runs[row, 1], runs[row, 2], runs[row, 3]]))
        symbol = np.append(left[rule], right[rule])
        place = np.append(place, place + grammar.length(left[rule]))
        rule = symbol - grammar.words
        inner = np.nonzero(rule >= 0)[0]
        inner = inner[holds[rule[inner]]]
        rule, place = rule[inner], place[inner]
    return np.concatenate(found)


def maximal(runs: np.ndarray) -> np.ndarray:
    """`runs` without those that are part of another of the same period, by start, then period."""
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    ends = runs[:, 0] + runs[:, 1]
    # Ends of each period's runs, shifted so that a later period never falls behind an earlier one.
    shifted = ends + runs[:, 2] * (ends.max(initial=0) + 1)
    reached = np.maximum.accumulate(np.append(-1, shifted[:-1])) if len(runs) else shifted
    runs = runs[shifted > reached]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Every run of `words` (numbers from 0) as rows of (start, length, period), none longer than `longest` words."""
    if len(words) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    grammar = re_pair(words)
    return maximal(derived_runs(grammar, crossing_runs(grammar, Blocks(words), longest or len(words))))


def _may_repeat(words: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Which of `n` texts hold three words in a row three times; without, a text has no run."""
    pairs = np.unique(words[:-1] * np.int64(len(words)) + words[1:], return_inverse=True)[1]
    threes = pairs[:-1] * np.int64(len(words)) + words[2:]
    one_text = text[2:] == text[:-2]
    number = np.unique(threes[one_text], return_inverse=True)[1]
    which, count = np.unique(text[2:][one_text] * np.int64(len(words)) + number, return_counts=True)
    return np.isin(np.arange(n), which[count > 2] // len(words))


def _runs_of_texts(texts: list[list[str]]) -> list[np.ndarray]:
    """The runs of each text, worked on together: a mark of its own after each text keeps runs apart."""
    sizes = np.array([len(t) for t in texts])
    runs = [np.zeros((0, 3), np.int64)] * len(texts)
    if sizes.sum() < LEAST_WORDS:
        return runs
    words = pd.factorize(np.array([w for t in texts for w in t], object))[0].astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    some = np.nonzero(_may_repeat(words, text, len(texts)))[0]
    if not len(some):
        return runs
    words, text = words[np.isin(text, some)], text[np.isin(text, some)]
    ends = np.nonzero(np.append(text[1:] != text[:-1], True))[0] + 1
    marked = np.insert(words, ends, words.max() + 1 + np.arange(len(ends)))
    marked = np.unique(marked, return_inverse=True)[1]
    starts = np.append(0, ends + np.arange(1, len(ends) + 1))
    found = periodic_runs(marked, int(sizes[some].max()))
    cuts = np.searchsorted(found[:, 0], starts)
    for i, at, low, high in zip(some, starts, cuts, cuts[1:]):
        runs[i] = found[low:high] - [at, 0, 0]
    return runs


def _collapsed(words: list[str], runs: np.ndarray) -> str:
    """The words joined by spaces, with the first period only of every run."""
    if not len(runs):
        return " ".join(words)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return " ".join([w for w, inside in zip(words, np.cumsum(steps)) if not inside])


_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ]
)


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[list[str]]]]:
    for batch in batches:
        ids, texts, n = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = WORD.findall(text.as_py() or "")
            if texts and n + len(words) > BLOCK_WORDS:
                yield ids, texts
                ids, texts, n = [], [], 0
            ids.append(doc_id)
            texts.append(words)
            n += len(words)
        if ids:
            yield ids, texts


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed: where each whole text repeats itself, and the text with each run's first period only.

    A run is a stretch of words of which those `period` apart are the same, for
    the smallest such period, that can't be extended; it has six words and four
    periods at least.  `runs` has start (word number from 0), length and
    period, by start, then period.  `collapsed` joins the words that are left
    by single spaces.

    Every row gives one row, also repeated ones; a NULL text counts as empty
    and has no runs.  Columns other than doc_id and text play no part.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _blocks_of(batches):
            runs = _runs_of_texts(texts)
            rows = [[dict(zip(("start", "length", "period"), r)) for r in found.tolist()] for found in runs]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip((ids, rows, list(map(_collapsed, texts, runs))), _SCHEMA.types)], schema=_SCHEMA
            )

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(find, schema)
