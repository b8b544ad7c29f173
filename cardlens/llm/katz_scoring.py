"""Log probabilities of texts under a Katz backoff model of words and word sequences.

A word after others has its discounted count over the count of what precedes
it, if the whole sequence was seen.  Otherwise it has the probability it has
after one word less, times a backoff weight of what precedes it, and so on
down to single words.  Discounts follow Good and Turing up to a count of 5,
and take half a count above.  The backoff weights are exact: after every
sequence, all probabilities add up to one.  Words that were never seen count
as one further word.

All sequences are counted, whatever the size of the corpus.  Texts are held in
chunks.  A chunk sends each of its distinct sequences once, with how often it
occurs there, to the shard that adds up this sequence for all chunks, and gets
the sum back.  So no table of sequences is ever written, and a very common
word or sequence is one entry of each chunk, like any other.  Backoff weights
are sums over what follows a sequence, and are added up in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.byte_text import Block, blocks, mixed, words
from cardlens.llm.tables import written

END = np.uint64(0x5851F42D4C957F2D)
#: Bytes of text in a chunk. The larger a chunk, the fewer distinct words and sequences there are to send.
CHUNK_BYTES = 1 << 22
#: Chunks whose sequences would fill one shard.
SHARD_CHUNKS = 4
LARGEST = 5
#: The least probability left for backing off, against rounding.
TINY = 1e-12

CHUNKS = "chunk long, doc_id array<long>, learned array<boolean>, sizes array<int>, texts binary"
#: `about` is the length of the sequences counted, or minus that length for the backoff weights of what precedes their last token.
ASKED = "chunk long, about int, shard long, keys binary, amounts binary"
SUMMED = "chunk long, about int, shard long, sums binary, tally array<long>"
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
EMPTY = pa.schema(
    [("chunk", pa.int64()), ("about", pa.int32()), ("shard", pa.int64()), ("keys", pa.binary()), ("amounts", pa.binary())]
)


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and text end in order, and the number of tokens of each text."""
    hashes, before = words(block, lower=True)
    return np.insert(hashes, before[1:], END), np.diff(before) + 1


def discounts(counts: dict[int, int]) -> np.ndarray:
    """What is left of a count r, as a share, for r up to LARGEST; `counts` has how many items occur r times.

    Where too few items are there for Good-Turing's estimate, half a count goes.
    """
    n = lambda r: counts.get(r, 0)
    out = np.array([1.0] + [1 - 0.5 / r for r in range(1, LARGEST + 1)])
    above = (LARGEST + 1) * n(LARGEST + 1) / n(1) if n(1) else 1.0
    for r in range(1, LARGEST + 1):
        if n(r) and above < 1:
            share = ((r + 1) * n(r + 1) / n(r) / r - above) / (1 - above)
            if 0.05 < share < 1:
                out[r] = share
    return out


def discounted(n: np.ndarray, shares: np.ndarray) -> np.ndarray:
    return np.where(n > LARGEST, n - 0.5, n * shares[np.minimum(n, LARGEST).astype(int)])


class Totals(NamedTuple):
    """Training tokens, how many of them are distinct, the discounts by length, and the probability of a word never seen."""

    total: int
    distinct: int
    shares: dict[int, np.ndarray]
    unseen: float


def packed(values: np.ndarray) -> bytes:
    """`values`, which take eight bytes each, compressed: first the lowest byte of all, then the next of all, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    data = data.as_py()
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).reshape(-1).view(kind)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpacked(data, kind) for data in column)])


def _chunked(most_bytes: int):
    """Texts (doc_id, learned, text) to chunks of about `most_bytes`, compressed."""

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, codec = TaskContext.get().partitionId() << 32, pa.Codec("zstd", 3)
        for batch in batches:
            for block in blocks(batch.column(2), most_bytes):
                sizes = pa.array(np.diff(block.bounds), pa.int32())
                own = [*(batch.column(i).slice(block.first, len(sizes)) for i in (0, 1)), sizes]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in own]
                texts = codec.compress(np.ascontiguousarray(block.data), asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([number]), *lists, pa.array([texts])], ["chunk", "doc_id", "learned", "sizes", "texts"])
                number += 1

    return chunk


class Chunk:
    """One chunk's tokens: the hash and text of each, and whether it is learned from."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        column = lambda name: row[name].combine_chunks().flatten() if isinstance(row, pa.Table) else row[name].flatten()
        self.id, self.doc_id, bounds = row["chunk"][0].as_py(), column("doc_id"), np.r_[0, np.cumsum(column("sizes").to_numpy(), dtype=np.int64)]
        data = pa.decompress(row["texts"][0].as_py(), int(bounds[-1]), "zstd")
        texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), data)
        self.hashes, sizes = map(np.concatenate, zip(*map(tokens, blocks(texts))))
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.learned = column("learned").to_numpy(zero_copy_only=False).astype(bool)[self.text]

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where a sequence of `length` tokens of one text ends, and the keys of these sequences."""
        last = max(len(self.text) - length + 1, 0)
        whole = np.flatnonzero(self.text[:last] == self.text[length - 1 :])
        return whole + length - 1, reduce(lambda key, c: mixed(key) + c, [self.hashes[whole + i] for i in range(length)])

    def asked(self, about: int, keys: np.ndarray, amounts: list[np.ndarray], shard_bits: int) -> pa.RecordBatch:
        """Each distinct key with its summed `amounts`, a row for each shard; a key's first bits are its shard."""
        distinct, of = np.unique(keys, return_inverse=True)
        sums = np.array([np.bincount(of, a, len(distinct)) for a in amounts])
        starts = np.arange(1 << shard_bits, dtype=np.uint64) << np.uint64(64 - shard_bits)
        bounds = np.r_[np.searchsorted(distinct, starts), len(distinct)]
        shards = np.flatnonzero(np.diff(bounds))
        parts = [slice(bounds[i], bounds[i + 1]) for i in shards]
        columns = [np.full(len(shards), self.id), np.full(len(shards), about, np.int32), shards]
        columns += [[packed(distinct[p]) for p in parts], [packed(sums[:, p].ravel()) for p in parts]]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["chunk", "about", "shard", "keys", "amounts"])


def _add_up(asked: pa.Table) -> pa.Table:
    """Sums over all chunks of what they asked one shard, for each in the order it asked; for followers, the backoff weight they give.

    The first row also has the shard's tally: how many keys have a sum of 1, 2
    and so on up to LARGEST + 1, how many have any, and the sum of all.
    """
    keys = [unpacked(data, np.uint64) for data in asked["keys"]]
    amounts = np.concatenate([unpacked(data, np.float64).reshape(-1, len(k)) for data, k in zip(asked["amounts"], keys)], axis=1)
    distinct, of = np.unique(np.concatenate(keys), return_inverse=True)
    first, *others = (np.bincount(of, a, len(distinct)) for a in amounts)
    tally = [*(int((first == r).sum()) for r in range(1, LARGEST + 2)), int((first > 0).sum()), int(first.sum())]
    sums = first
    if others:
        kept, lower = others
        sums = np.log10(np.maximum(1 - kept / np.maximum(first, 1), TINY) / np.maximum(1 - lower, TINY))
    parts = np.split(sums[of], np.cumsum([len(k) for k in keys])[:-1])
    tallies = pa.array([tally] + [None] * (len(asked) - 1), pa.list_(pa.int64()))
    columns = [asked["chunk"], asked["about"], asked["shard"], pa.array([packed(p) for p in parts]), tallies]
    return pa.table(columns, ["chunk", "about", "shard", "sums", "tally"])


def _found(summed: pa.Table, about: int, keys: np.ndarray) -> np.ndarray:
    """What a chunk got for each of `keys`: its shards in order have its distinct keys in order."""
    own = summed.select(["shard", "sums"]).filter(pa.array(summed["about"].to_numpy() == about)).sort_by("shard")
    return _joined(own["sums"], np.float64)[np.unique(keys, return_inverse=True)[1]]


def _probabilities(chunk: Chunk, summed: pa.Table, totals: Totals, order: int) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each token after up to `order` - 1 others, and the training count of each token."""
    n = counts = _found(summed, 1, chunk.hashes)
    left = discounted(counts, totals.shares[1]) / max(totals.total, 1)
    out = np.log10(np.where(counts > 0, left, totals.unseen))
    for length in range(2, order + 1):
        ends, keys = chunk.sequences(length)
        if not len(ends):
            break
        # Every sequence that doesn't end a text is followed as often as it occurs.
        m, n = n[ends - 1], np.zeros(len(out))
        n[ends] = now = _found(summed, length, keys)
        backed_off = out[ends] + np.where(m > 0, _found(summed, -length, _before(chunk, length, ends)), 0.0)
        seen = np.log10(np.where(now > 0, discounted(now, totals.shares[length]), 1.0) / np.maximum(m, 1))
        out[ends] = np.where(now > 0, seen, backed_off)
    return out, counts


def _before(chunk: Chunk, length: int, ends: np.ndarray) -> np.ndarray:
    """Keys of the sequences of `length` that end at `ends`, without their last tokens."""
    places, keys = chunk.sequences(length - 1)
    return keys[np.searchsorted(places, ends - 1)]


def _count_sequences(chunks: DataFrame, order: int, shard_bits: int) -> DataFrame:
    """For each chunk, how often its sequences of up to `order` tokens occur in all training texts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                chunk = Chunk(batch.slice(i, 1))
                for length in range(1, order + 1):
                    ends, keys = chunk.sequences(length)
                    if len(ends):
                        yield chunk.asked(length, keys, [chunk.learned[ends]], shard_bits)

    return chunks.mapInArrow(ask, ASKED).groupBy("about", "shard").applyInArrow(_add_up, SUMMED)


def _backoff_weights(chunks: DataFrame, summed: DataFrame, totals: Totals, length: int, shard_bits: int) -> DataFrame:
    """For each chunk, the backoff weights of what precedes the last token in its sequences of `length`.

    They come from three sums over the tokens that follow in training: their
    count, their discounted count, and their probability after one token less.
    Each occurrence adds its part of the last two.
    """

    def ask(own: pa.Table, found: pa.Table) -> pa.Table:
        chunk = Chunk(own)
        ends, keys = chunk.sequences(length)
        if not len(ends):
            return pa.Table.from_batches([], EMPTY)
        n = _found(found, length, keys)
        lower = 10 ** _probabilities(chunk, found, totals, length - 1)[0][ends]
        part = chunk.learned[ends] / np.maximum(n, 1)
        amounts = [chunk.learned[ends], part * discounted(n, totals.shares[length]), part * lower]
        return pa.Table.from_batches([chunk.asked(-length, _before(chunk, length, ends), amounts, shard_bits)])

    asked = chunks.groupBy("chunk").cogroup(summed.groupBy("chunk")).applyInArrow(ask, ASKED)
    return asked.groupBy("about", "shard").applyInArrow(_add_up, SUMMED)


def _totals(counted: DataFrame, order: int) -> Totals:
    sums = [F.sum(F.col("tally")[i]) for i in range(LARGEST + 3)]
    tallies = {r[0]: r[1:] for r in counted.where(F.col("tally").isNotNull()).groupBy("about").agg(*sums).collect()}
    shares = {k: discounts(dict(enumerate(tallies.get(k, ())[: LARGEST + 1], 1))) for k in range(1, order + 1)}
    *sizes, distinct, total = tallies.get(1, (0,) * (LARGEST + 3))
    few = [(r, n) for r, n in enumerate(sizes[:LARGEST], 1)]
    left = sum(n * r * shares[1][r] for r, n in few)
    left += total - sum(n * r for r, n in few) - 0.5 * (distinct - sum(n for _, n in few))
    return Totals(total, distinct, shares, 1 - left / max(total, 1))


def katz_scores(docs: DataFrame, training: Column, order: int = 2, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Scores of every text (doc_id, text) under a model learned from the rows where `training` holds.

    Tokens are the words, A-Z in lower case, and one end for each text.  Each
    is judged by up to `order` - 1 tokens before it.  `chunk_bytes` is how much
    text is worked on at a time; it changes no score.

    Returns one row for each of `docs`: doc_id, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (add-one probabilities of single
    words) and score, both log10.  NULL texts are empty and have their end
    only.  Rows may share a doc_id; each is scored by its own text.  Without
    training rows every token is unseen.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(training, F.lit(False)).alias("learned"), "text")
    chunks = written(rows.mapInArrow(_chunked(chunk_bytes), CHUNKS), "text-chunks", batch_rows=4000)
    shard_bits = max(chunks.count() // SHARD_CHUNKS, 1).bit_length()
    summed = written(_count_sequences(chunks, order, shard_bits), "sequence-counts", batch_rows=8)
    totals = _totals(summed, order)
    for length in range(2, order + 1):
        summed = summed.unionByName(written(_backoff_weights(chunks, summed, totals, length, shard_bits), "backoff-weights"))

    def score(own: pa.Table, found: pa.Table) -> pa.Table:
        chunk = Chunk(own)
        scores, counts = _probabilities(chunk, found, totals, order)
        texts = len(chunk.doc_id)
        add = lambda values: np.bincount(chunk.text, values, texts)
        base = add(np.log10((counts + 1) / (totals.total + totals.distinct + 1)))
        whole = [np.bincount(chunk.text, minlength=texts), add(counts > 0).astype(np.int64), np.full(texts, totals.total)]
        names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([chunk.doc_id, *whole, base, add(scores)], names)

    return chunks.groupBy("chunk").cogroup(summed.groupBy("chunk")).applyInArrow(score, SCORES)
