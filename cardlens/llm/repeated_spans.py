"""Removal of long byte strings that occur more than once in a corpus.

Every string of 200 bytes is judged exactly, but few are compared one by one.
Among the 32-byte grams inside a string, the one with the smallest hash is its
marker; equal strings have equal markers.  Neighbouring strings mostly share
one, so a text falls into short runs of starts with one marker each:

1. Markers of all runs are counted.  Runs whose marker occurs once hold no
   repeated string.
2. The other runs are gathered with their bytes.  Runs with equal bytes repeat
   as a whole and are gathered once.
3. Runs with one marker meet in one task, which compares their strings and
   returns the repeated ones as byte ranges.
4. The ranges go back to their texts, and the bytes under them are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.byte_text import Block, blocks, running_hash, substring_hash
from cardlens.llm.tables import written

LENGTH = 200
GRAM = 32
GRAMS = LENGTH - GRAM + 1
LAST = np.uint64(2**64 - 1)
BLOCK_BYTES = 1 << 19
#: Bytes of runs hashed at a time when they are compared: hashing takes many times the memory of its result.
HASHED_BYTES = 1 << 17
#: Runs compared in one task: about 5 MB of text and 2.5 million strings.
GROUP_RUNS = 16_384
#: The filter of repeated markers has this many bits (32 MB); more markers than that only let more runs through.
FILTER_BITS = 1 << 28
PAGE_BITS = 1 << 15


def runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first start, number of starts, marker and hash of all bytes of each run.

    Starts count from the beginning of the block.  All strings of a run have
    their marker at one place, so a run has at most GRAMS starts, and equal
    strings are always in different runs.
    """
    data, bounds = block.data, block.bounds
    texts = np.flatnonzero(np.diff(bounds) >= LENGTH)
    if not len(texts):
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    sums = running_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = substring_hash(sums, at, at + GRAM)
    # The place in the low bits makes the leftmost of equal grams the smallest.
    places = np.uint64((1 << len(data).bit_length()) - 1)
    padded = np.full(ceil(len(grams) / GRAMS) * GRAMS, LAST)
    padded[: len(grams)] = (grams & ~places) | at.view(np.uint64)
    table = padded.reshape(-1, GRAMS)
    ahead = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(table, axis=1).ravel()
    n = len(data) - LENGTH + 1
    place = (np.minimum(ahead[:n], behind[GRAMS - 1 : GRAMS - 1 + n]) & places).view(np.int64)

    new = np.ones(n, bool)
    new[1:] = place[1:] != place[:-1]
    new[bounds[texts]] = True
    edges = np.zeros(n + 1, np.int8)
    edges[bounds[texts]] += 1
    np.subtract.at(edges, bounds[texts + 1] - LENGTH + 1, 1)  # the first start that would leave the text
    starts = np.flatnonzero(new & np.cumsum(edges[:n], dtype=np.int8).astype(bool))
    text = texts[np.searchsorted(bounds[texts], starts, "right") - 1]
    stop = np.minimum(np.r_[starts[1:], n], bounds[text + 1] - LENGTH + 1)
    return text, starts, stop - starts, grams[place[starts]], substring_hash(sums, starts, stop + LENGTH - 1)


def _markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0), BLOCK_BYTES):
            found, n = np.unique(runs(block)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["marker", "n"])


def _bit(marker: np.ndarray) -> np.ndarray:
    return (marker & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def marker_filter(rows: DataFrame) -> np.ndarray:
    """A bit for each value of a marker's low bits, set where a marker occurs more than once."""
    counts = rows.select("text").mapInArrow(_markers, "marker long, n long").groupBy("marker").agg(F.sum("n").alias("n"))
    bit = F.col("marker").bitwiseAND(FILTER_BITS - 1)
    pages = counts.where("n > 1").groupBy(F.floor(bit / PAGE_BITS).cast("int").alias("page"))
    found = pages.agg(F.bitmap_construct_agg((bit % PAGE_BITS).cast("long")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for page, bits in zip(found["page"].to_pylist(), found["bits"].to_pylist()):
        out[page * PAGE_BITS // 8 : (page + 1) * PAGE_BITS // 8] = np.frombuffer(bits, np.uint8)
    return out


def repeated_runs(rows: DataFrame) -> DataFrame:
    """row_id, start, run (hash of its bytes), marker and bytes of each run whose marker may be repeated.

    Each task gives the bytes of equal runs once; the others have NULL.
    """
    bits = rows.sparkSession.sparkContext.broadcast(marker_filter(rows))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in blocks(batch.column(1), BLOCK_BYTES):
                text, start, n, marker, run = runs(block)
                bit = _bit(marker)
                kept = np.flatnonzero(bits.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                own = []
                for h, s, k in zip(run[kept].tolist(), start[kept].tolist(), n[kept].tolist()):
                    own.append(None if h in seen else block.data[s : s + k + LENGTH - 1].tobytes())
                    seen.add(h)
                row = batch.column(0).slice(block.first).take(pa.array(text[kept]))
                arrays = [row, pa.array(start[kept] - block.bounds[text[kept]])]
                arrays += [pa.array(run[kept].view(np.int64)), pa.array(marker[kept].view(np.int64)), pa.array(own, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["row_id", "start", "run", "marker", "bytes"])

    return rows.select("row_id", "text").mapInArrow(gather, "row_id long, start long, run long, marker long, bytes binary")


def _compare(group: pa.Table) -> pa.Table:
    """run, from and to: the byte ranges of each run that repeated strings cover."""
    _, first = np.unique(group["run"].to_numpy(), return_index=True)
    group = group.take(pa.array(first))
    pieces = group["bytes"].combine_chunks().cast(pa.large_binary())
    bounds = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    n = np.diff(bounds) - LENGTH + 1
    before = np.r_[0, np.cumsum(n)]  # strings of earlier runs
    strings = np.empty(before[-1], np.uint64)
    i = 0
    while i < len(n):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + HASHED_BYTES, "right")) - 1)
        start = np.arange(before[j] - before[i]) + np.repeat(np.arange(j - i), n[i:j]) * (LENGTH - 1)
        strings[before[i] : before[j]] = substring_hash(running_hash(data[bounds[i] : bounds[j]]), start, start + LENGTH)
        i = j
    order = np.argsort(strings)
    strings = strings[order]
    same = strings[1:] == strings[:-1]
    again = np.zeros(len(strings), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    begins, ends = again.copy(), again.copy()
    begins[1:] &= ~again[:-1]
    ends[:-1] &= ~again[1:]
    begins[before[:-1]] = again[before[:-1]]
    ends[before[1:] - 1] = again[before[1:] - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    run = np.searchsorted(before, begins, "right") - 1
    return pa.table({
        "run": group["run"].take(pa.array(run)),
        "from": pa.array(begins - before[run]),
        "to": pa.array(ends - before[run] + LENGTH),
    })


def repeated_ranges(rows: DataFrame) -> DataFrame:
    """row_id and ranges: the byte ranges of each text (row_id, text) that repeated strings cover; they may overlap."""
    found = written(repeated_runs(rows), "repeated-runs")
    counts = found.groupBy("run").agg(F.count("*").alias("n"), F.max(F.octet_length("bytes")).alias("size"))
    whole = counts.where("n > 1").select("run", F.lit(0).cast("long").alias("from"), F.col("size").cast("long").alias("to"))
    single = found.where("bytes is not null")
    groups = ceil(single.count() / GROUP_RUNS) or 1
    group = F.pmod(F.xxhash64("marker"), F.lit(groups)).alias("group")
    parts = single.select("run", "bytes", group).groupBy("group").applyInArrow(_compare, "run long, from long, to long")
    covered = whole.unionByName(parts)
    placed = found.select("row_id", "start", "run").join(covered, "run")
    span = F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    return placed.groupBy("row_id").agg(F.collect_set(span).alias("ranges"))


def cut(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """`text` without the bytes in `ranges`, and the number of separate runs removed."""
    kept, at, n = [], 0, 0
    for start, end in sorted(ranges):
        if start > at or not n:
            kept.append(text[at:start])
            n += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), n


def remove_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with kept (the remaining bytes), n_bytes, n_removed and n_spans.

    A byte goes if a string of 200 bytes that covers it starts anywhere else
    too, in its own text or another; strings never span texts, and all are
    judged on the input.  NULL texts count as empty.  doc_id must be unique.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    ranges = written(repeated_ranges(docs.select(F.col("doc_id").alias("row_id"), text)), "repeated-ranges")
    columns = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    rows = docs.select(*columns).join(ranges.withColumnRenamed("row_id", "doc_id"), "doc_id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            spans = [[(r["from"], r["to"]) for r in s or ()] for s in batch.column("ranges").to_pylist()]
            done = [cut(t, s) for t, s in zip(texts, spans)]
            arrays = [batch.column(c) for c in columns]
            arrays += [pa.array([k for k, _ in done], pa.binary()), pa.array([len(t) for t in texts], pa.int64())]
            arrays += [pa.array([len(t) - len(k) for t, (k, _) in zip(texts, done)], pa.int64())]
            arrays += [pa.array([n for _, n in done], pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = docs.select(*columns).schema.simpleString()[7:-1]
    return rows.select(*columns, "ranges").mapInArrow(remove, f"{schema},kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint")
