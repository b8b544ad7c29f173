"""Documents that hold passages of a benchmark, word for word or reworded.

1. Benchmark items become TF-IDF vectors, with word frequencies from all
   documents.  A randomised singular value decomposition of each block of items
   gives the latent space they span.
2. Every document is cut into overlapping windows about as long as the items.
   A window can only be close to an item if most of its weight lies on words of
   the benchmark, which two running sums tell; the others are done with.
3. The remaining windows are projected into the latent space and compared with
   the items by cosine.
4. A candidate counts if the longest common subsequence of words covers most of
   the item, and the item's rarest words, which carry its answer, are there.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.byte_text import blocks, words

COSINE = 0.6
COMMON = 0.6
ANSWER = 0.5
BLOCK_ITEMS = 256
RANK = 256
#: Items per pass over the documents; a larger benchmark takes several passes.
PASS_ITEMS = 16_384
#: Ratio of neighbouring window lengths.
STEP = 1.5


class Items(NamedTuple):
    """A pass's items: ids, words, sorted vocabulary and its weights, and per block of items the latent space."""

    ids: list
    words: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray
    other: float
    spaces: list[tuple[list[int], np.ndarray, np.ndarray]]


def _word_lists(texts: pa.ChunkedArray) -> list[np.ndarray]:
    out = []
    for block in blocks(texts):
        hashes, before = words(block, lower=True)
        out += [hashes[i:j] for i, j in zip(before, before[1:])]
    return out


def _places(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places in the vocabulary, its length for other words."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, len(vocabulary))


def document_frequencies(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many texts hold each word."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes, before = words(block, lower=True)
                place = _places(known, hashes)
                text = np.repeat(np.arange(len(before) - 1), np.diff(before))
                found = place < len(known)
                total += np.bincount(np.unique(text[found] * len(known) + place[found]) % len(known), minlength=len(known))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "n"])

    rows = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(vocabulary), np.int64)
    out[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return out


def latent_space(matrix: np.ndarray, rank: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Randomised SVD: the leading right singular vectors of `matrix`, and its rows in their space."""
    rank = min(rank, *matrix.shape)
    sample = matrix @ np.random.default_rng(seed).standard_normal((matrix.shape[1], min(rank + 8, matrix.shape[1])))
    for _ in range(2):
        sample = matrix @ (matrix.T @ np.linalg.qr(sample)[0])
    basis = np.linalg.qr(sample)[0]
    _, _, right = np.linalg.svd(basis.T @ matrix, full_matrices=False)
    right = right[:rank].T
    return right, matrix @ right


def fit_items(items: DataFrame, texts: DataFrame, n_texts: int) -> Items:
    """The model of one pass's items (item_id, text); the blocks are decomposed in parallel."""
    table = items.orderBy("item_id", "text").toArrow()
    lists = _word_lists(table["text"])
    vocabulary = np.unique(np.concatenate(lists))
    weights = np.log((n_texts + 1) / (document_frequencies(texts, vocabulary) + 1)) + 0.01
    numbered = [(i // BLOCK_ITEMS, i, w.tobytes()) for i, w in enumerate(lists) if len(w)]
    shared = items.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def decompose(group: pa.Table) -> pa.Table:
        vocabulary, weights = shared.value
        group = group.sort_by("nth")
        own = [_places(vocabulary, np.frombuffer(w, np.uint64)) for w in group["words"].to_pylist()]
        used = np.unique(np.concatenate(own))
        matrix = np.stack([np.bincount(np.searchsorted(used, w), minlength=len(used)) for w in own]) * weights[used]
        right, left = latent_space(matrix, RANK)
        left /= np.linalg.norm(matrix, axis=1, keepdims=True)
        parts = [used.tobytes(), right.astype(np.float32).tobytes(), left.astype(np.float32).tobytes()]
        return pa.table({"block": group["block"][:1], "terms": parts[:1], "basis": parts[1:2], "items": parts[2:]})

    frame = items.sparkSession.createDataFrame(numbered, "block long, nth long, words binary")
    found = frame.groupBy("block").applyInArrow(decompose, "block long, terms binary, basis binary, items binary")
    spaces = []
    for row in found.collect():
        terms = np.frombuffer(row["terms"], np.int64)
        right = np.frombuffer(row["basis"], np.float32).reshape(len(terms), -1)
        basis = np.zeros((len(vocabulary) + 1, right.shape[1]), np.float32)
        basis[terms] = right * weights[terms, None]
        nth = [i for b, i, _ in numbered if b == row["block"]]
        spaces.append((nth, basis, np.frombuffer(row["items"], np.float32).reshape(len(nth), -1)))
    return Items(table["item_id"].to_pylist(), lists, vocabulary, weights, float(np.log(n_texts + 1)) / 2, spaces)


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by one big integer with a bit for each word of `a`."""
    where: dict[int, int] = {}
    for i, w in enumerate(a):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        hit = row & where.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def is_copy(item: np.ndarray, weights: np.ndarray, region: np.ndarray) -> float:
    """Share of the item's words that `region` has in order, or 0 if that, or its rarest words, is too little."""
    share = common_words(item.tolist(), region.tolist()) / len(item)
    rarest = item[np.argsort(-weights, kind="stable")[: ceil(len(item) / 4)]]
    return share if share >= COMMON and np.isin(rarest, region).mean() >= ANSWER else 0.0


def window_length(n: int) -> int:
    """The largest power of STEP that isn't above `n`, as a number of words."""
    return int(STEP ** int(np.log(n + 0.5) / np.log(STEP)))


def search(hashes: np.ndarray, before: np.ndarray, items: Items, by_length: dict) -> dict[tuple[int, int], float]:
    """Best share of common words by (text number, item number)."""
    found: dict[tuple[int, int], float] = {}
    place = _places(items.vocabulary, hashes)
    square = np.append(items.weights, 0.0)[place] ** 2
    inside = np.r_[0, np.cumsum(square)]
    total = np.r_[0, np.cumsum(np.where(place < len(items.vocabulary), square, items.other**2))]
    ends = np.repeat(before[1:], np.diff(before))
    for length, groups in by_length.items():
        start = np.arange(0, len(hashes), max(1, length // 4))
        stop = np.minimum(start + length, ends[start])
        keep = (stop - start) * 2 > length
        start, stop = start[keep], stop[keep]
        near = inside[stop] - inside[start] >= COSINE**2 * (total[stop] - total[start])
        start, stop = start[near], stop[near]
        for i in range(0, len(start), 1024):
            at = start[i : i + 1024, None] + np.arange(length)
            terms = np.where(at < stop[i : i + 1024, None], place[np.minimum(at, len(place) - 1)], len(items.vocabulary))
            norm = np.sqrt(total[stop[i : i + 1024]] - total[start[i : i + 1024]])
            for basis, latent, numbers in groups:
                cosine = basis[terms].sum(axis=1) @ latent.T / norm[:, None]
                for row, nth in zip(*np.nonzero(cosine >= COSINE)):
                    item, s = numbers[nth], int(start[i + row])
                    text = int(np.searchsorted(before, s, "right")) - 1
                    if found.get((text, item), 0) == 1:
                        continue
                    own = items.words[item]
                    region = hashes[max(before[text], s - len(own) // 2) : min(before[text + 1], s + length + len(own))]
                    share = is_copy(own, items.weights[_places(items.vocabulary, own)], region)
                    if share > found.get((text, item), 0):
                        found[text, item] = share
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and common_share for each document and each benchmark item that it holds.

    common_share is the part of the item's words that the document has in
    order, at least 0.6.  NULL and empty texts and items match nothing;
    repeated rows and items give one row each for a pair of ids.  Other
    columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    items = benchmark.select("item_id", "text").where(r"text rlike '[^\\x20\\x09-\\x0D]'").distinct()
    kinds = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, common_share double"
    n_items, n_texts = items.count(), texts.count()
    passes = ceil(n_items / PASS_ITEMS)
    out = docs.sparkSession.createDataFrame([], schema)
    for nth in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == nth)
        if not own.isEmpty():
            out = out.unionByName(_matches(texts, fit_items(own, texts.select("text"), n_texts), schema))
    return out.groupBy("doc_id", "item_id").agg(F.max("common_share").alias("common_share"))


def _matches(texts: DataFrame, model: Items, schema: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(model)
    item_type = pa.array(model.ids).type

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        by_length: dict[int, list] = {}
        for numbers, basis, latent in items.spaces:
            lengths = np.array([window_length(len(items.words[i])) for i in numbers])
            for length in np.unique(lengths).tolist():
                own = lengths == length
                by_length.setdefault(length, []).append((basis, latent[own], np.array(numbers)[own].tolist()))
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, before = words(block, lower=True)
                found = search(hashes, before, items, by_length) if len(hashes) else {}
                doc = batch.column(0).slice(block.first).take(pa.array([t for t, _ in found], pa.int64()))
                item = pa.array([items.ids[i] for _, i in found], item_type)
                shares = pa.array(list(found.values()), pa.float64())
                yield pa.RecordBatch.from_arrays([doc, item, shares], ["doc_id", "item_id", "common_share"])

    return texts.mapInArrow(match, schema)
