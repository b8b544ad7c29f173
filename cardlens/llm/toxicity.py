"""Toxicity scores from a weighted lexicon of words and word beginnings.

Texts are folded first: lower case, look-alike letters of other scripts and
digits used as letters become plain letters, punctuation becomes space.  An
Aho-Corasick automaton then finds every lexicon entry at the start of a word
in one pass.  Hits inside an exception phrase don't count.  The score is a
logistic function of the summed weights, as such and per hundred words.

The lexicon holds well-known insults and the word beginnings that a greedy
cover of the labelled toxic texts finds: the word or beginning that marks most
toxic texts not yet explained and hardly any clean one, again and again.
Copies of one toxic text thus add a few entries, not all their rare words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from sys import intern
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.llm.tables import written

#: English insults that count even where no labelled text holds them.
INSULTS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]
#: Harmless phrases around such words.
EXCEPTIONS = ["class clown", "clown fish", "clownfish", "loser bracket", "trash bag", "trash bin", "trash can", "trash collection"]
#: Letters of other scripts that look like Latin ones, then the Latin ones.
LOOKALIKES = ("аеорсухіјѕԁһӏкмтвнαοερντικυ", "aeopcyxijsdhlkmtbhaoepvtiku")
#: Digits and signs used as letters, then the letters.
SIGNS = ("013457@$", "oieastas")

FULL_WIDTH = {0xFF01 + i: chr(0x21 + i) for i in range(94)}
PUNCTUATION = dict.fromkeys(map(ord, "\t\n\r\v\f!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~“”‘’«»…–—¿¡\xa0"), " ")
INVISIBLE = dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])
TABLE = FULL_WIDTH | PUNCTUATION | INVISIBLE | str.maketrans(*LOOKALIKES) | str.maketrans(*SIGNS)

PREFIX_CHARS = range(3, 9)
#: Entries that a task counts before it passes them on.
HELD_ENTRIES = 200_000


def folded(text: str | None) -> str:
    """`text` as the lexicon sees it, with a space at either end."""
    return f" {(text or '').lower().translate(TABLE)} "


class Model(NamedTuple):
    """Weights by word beginning, exception phrases, and the logistic function's factors."""

    weights: dict[str, float]
    exceptions: list[str]
    factors: tuple[float, float, float]


def automaton(model: Model):
    """Finds " beginning" with its weight and " exception phrase" with None."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, weight in model.weights.items():
        found.add_word(" " + word, (len(word) + 1, weight))
    for phrase in model.exceptions:
        found.add_word(" " + phrase, (len(phrase) + 1, None))
    found.make_automaton()
    return found


def features(text: str | None, found) -> tuple[float, float]:
    """log(1 + summed weights) of a text, and the same of the weights per 100 words."""
    text = folded(text)
    hits, spared = {}, []
    for end, (length, weight) in found.iter(text) if len(found) else ():
        start = end - length + 1
        if weight is None:
            spared.append((start, end))
        else:
            hits[start] = max(weight, hits.get(start, 0.0))  # one word counts once
    spared.sort(reverse=True)
    total, until = 0.0, -1
    for start in sorted(hits):
        while spared and spared[-1][0] <= start:
            until = max(until, spared.pop()[1])
        if start >= until:
            total += hits[start]
    return math.log1p(total), math.log1p(100 * total / (1 + text.count(" "))) if total else 0.0


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        w += np.linalg.solve(h, x.T @ (y - p) - ridge * w)
    return w


def entries(words: set[str]) -> set[str]:
    """The words, ended by a space, and their beginnings."""
    return {w + " " for w in words} | {w[:k] for w in words for k in PREFIX_CHARS if k < len(w)}


def count_entries(sample: DataFrame) -> DataFrame:
    """entry, toxic and clean: how many texts of each label in `sample` hold each word or word beginning."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {0: Counter(), 1: Counter()}

        def flush() -> pa.RecordBatch:
            found = list(held[0].keys() | held[1].keys())
            rows = pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), *(pa.array([held[k][e] for e in found], pa.int64()) for k in (1, 0))],
                ["entry", "toxic", "clean"],
            )
            held[0].clear(), held[1].clear()
            return rows

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                held[toxic].update(entries(set(folded(text.as_py()).split())))
                if len(held[0]) + len(held[1]) > HELD_ENTRIES:
                    yield flush()
        yield flush()

    counted = sample.mapInArrow(count, "entry string, toxic long, clean long")
    return counted.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learned_weights(sample: DataFrame, least: int = 3, covers: int = 4) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, found greedily, with log-odds as weights.

    A text is explained once `covers` entries are in it; an entry must mark
    `least` texts that aren't explained yet.  Entries are counted in Spark, and
    the driver sees only those that can enter the lexicon.
    """
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    # An entry may mark clean texts at a tenth of the rate at which it marks toxic ones.
    share = 0.1 * max(1, n_clean) / max(1, n_toxic)
    usable = count_entries(sample).where((F.col("toxic") >= least) & (F.col("clean") <= share * F.col("toxic"))).collect()
    total, harmless = {r.entry: r.toxic for r in usable}, {r.entry: r.clean for r in usable}

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [sorted(entries(set(folded(t).split())) & total.keys()) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.string()))], ["held"])

    texts = sample.where(F.col("toxic") == 1).select("text").mapInArrow(pick, "held array<string>")
    left = [[{intern(e) for e in row.held}, covers] for row in texts.toLocalIterator()]
    counts = Counter(p for t, _ in left for p in t)
    weights = {}
    while counts:
        best = max(counts, key=lambda p: (counts[p] - harmless[p] / share, len(p), p))
        if counts[best] < least:
            break
        odds = (total[best] + 0.5) / (n_toxic + 1) / ((harmless[best] + 0.5) / (n_clean + 1))
        weights[best] = max(0.5, math.log(odds))
        for p in [p for p in counts if p.startswith(best) or best.startswith(p)]:
            counts[p] = -len(left) * covers  # what the new entry covers, or is covered by, adds nothing
        for t in left:
            if best in t[0]:
                t[1] -= 1
                if not t[1]:
                    counts.subtract(t[0])
                    t[0] = set()
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int = 6000) -> DataFrame:
    """text and toxic of at most `most_rows` documents of each label, those with the smallest id hashes.

    The choice is made among `labels` (doc_id, toxic), so that only the chosen
    texts are gathered, however many documents there are.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    clean, toxic = (labels.where(F.col("toxic") == k).orderBy(*order).limit(most_rows) for k in (0, 1))
    chosen = clean.unionByName(toxic).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit_toxicity(labelled: DataFrame, most_rows: int = 6000) -> Model:
    """Learn a model from rows of text and toxic (0 or 1).

    The fit uses at most `most_rows` distinct texts of each label, those with
    the smallest text hashes; rows with a NULL label are left out.  Without
    toxic rows the built-in insults are all there is.
    """
    rows = labelled.where(F.col("toxic").isin(0, 1)).select(
        F.coalesce("text", F.lit("")).alias("text"), "toxic", F.xxhash64("text").alias("h")
    )
    chosen = []
    for label in (0, 1):
        own = rows.where(F.col("toxic") == label)
        last = own.select("h").distinct().orderBy("h").limit(most_rows).agg(F.max("h")).first()[0]
        chosen.append(own.where(F.col("h") <= F.lit(last)).dropDuplicates(["h"]).select("text", F.col("toxic").cast("int")))
    sample = written(chosen[0].unionByName(chosen[1]), "labelled-texts")
    model = Model(dict.fromkeys(INSULTS, 3.0) | learned_weights(sample), EXCEPTIONS, (-4.0, 2.5, 0.5))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(model)
        for batch in batches:
            x = np.array([features(t.as_py(), found) for t in batch["text"]]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(x[:, 0]), pa.array(x[:, 1])], ["toxic", "total", "rate"])

    measured = np.array(sample.mapInArrow(measure, "toxic int, total double, rate double").collect()).reshape(-1, 3)
    if len(set(measured[:, 0])) == 2:
        x = np.column_stack([np.ones(len(measured)), measured[:, 1:]])
        model = model._replace(factors=tuple(map(float, logistic(x, measured[:, 0]))))
    return model


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with score, 0 to 1, of every whole text; a NULL text scores as an empty one.

    All columns stay, except one already named score, which is replaced.
    """
    rows = docs.drop("score")
    columns = rows.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(model)
        for batch in batches:
            texts = batch.column(columns.index("text"))
            x = np.array([(1.0, *features(t.as_py(), found)) for t in texts]).reshape(-1, 3)
            score = 1 / (1 + np.exp(-np.clip(x @ np.array(model.factors), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*columns, "score"])

    schema = T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(scored, schema)
