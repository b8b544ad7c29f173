"""Near-duplicate documents by Order MinHash.

A text's shingles are its runs of five words, each labelled with how often it
occurred before.  One sketch takes the few shingles with the smallest hashes
and keeps them in text order, so that it agrees for two texts only if both
hold the same ones in the same order.  Texts that share any of their sketches
are candidates.  A candidate pair is linked if at least 0.8 of its shingles
are shared and a banded alignment of the words confirms the order.

First, all members of a bucket are compared with one of them only, which joins
up most classes.  Then come all pairs that still are in different classes:
members of a small bucket are compared with each other, and those of large
buckets with every text that can share enough shingles with them.  To find
these, shingles are ordered from the rarest to the most frequent.  Similar
texts share one of their first fifth, and its place in both texts limits how
many more they can share.  So a passage that many texts have in common brings
none of them together.  Edited copies of one text share most of it, though, and
differ in where they were edited.  They are first compared with the least
edited one, which joins up most of them, and the rest only where their edits
leave enough in common.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.byte_text import Block, blocks, mixed, words
from cardlens.llm.components import connected_components
from cardlens.llm.tables import joined_by_size, written

SHINGLE = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, sixteen sketches of three shingles all differ for one pair in 100,000.
SKETCHES = 16
KEPT = 3
#: Rounds that compare a bucket's members with one of them, to save comparisons later.
ROUNDS = 2
#: Members of buckets up to this size are all compared with each other.
SMALL = 16
#: Numbers of 64 bits that hold, for each of as many groups of shingles, whether a text has an odd number of them.
PARITIES = 8
#: Of the remaining pairs, this many between the same two classes are compared before the others.
FEW = 8
#: Pairs of texts that a task compares at a time.
PAIRS = 128
LAST = np.uint64(2**64 - 1)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the block in order, and their text numbers."""
    hashes, before = words(block)
    n = max(0, len(hashes) - SHINGLE + 1)
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    out = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    whole = text[:n] == text[SHINGLE - 1 :][:n]
    return mixed(out[whole]), text[:n][whole]


def labelled(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """`hashes` changed by how often the same one occurred before in its text."""
    key = mixed(hashes + text.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(key, kind="stable")
    first = np.ones(len(key), bool)
    first[1:] = key[order][1:] != key[order][:-1]
    nth = np.arange(len(key)) - np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
    out = hashes.copy()
    again = order[nth > 0]
    out[again] = mixed(hashes[again] + nth[nth > 0].astype(np.uint64))
    return out


def sketches(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers with at least one shingle, and their SKETCHES sketches each."""
    hashes, text = shingles(block)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros((0, SKETCHES), np.int64)
    hashes = labelled(hashes, text)
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    lengths = np.diff(np.r_[starts, len(text)])
    own = np.repeat(np.arange(len(starts)), lengths)
    out = np.zeros((len(starts), SKETCHES), np.uint64)
    for s in range(SKETCHES):
        h = (hashes ^ np.uint64(0xA0761D6478BD642F * (s + 1) % 2**64)) * np.uint64(0xE7037ED1A0B428DB)
        h ^= h >> np.uint64(31)
        left = h.copy()
        for _ in range(KEPT):
            smallest = np.minimum.reduceat(left, starts)
            left[left == smallest[own]] = LAST
        chosen = np.flatnonzero(left != h)
        mine = own[chosen]
        # The chosen shingles of each text in order, as one polynomial.
        first = np.searchsorted(mine, np.arange(len(starts)))
        place = (np.arange(len(chosen)) - first[mine]).astype(np.uint64)
        factor = np.uint64(0x9FB21C651E98DF25) + place * np.uint64(0x589965CC75374CC4)
        out[:, s] = mixed(np.add.reduceat(mixed(hashes[chosen] + place) * factor, first))
    return text[starts], out.view(np.int64)


def edits(a: list, b: list, most: int) -> int | None:
    """Insertions and deletions that turn `a` into `b`, or None if more than `most`.

    Follows each diagonal of the alignment only as far as `most` edits can
    lead, so the band is as wide as the edits allowed.
    """
    n, m = len(a), len(b)
    if abs(n - m) > most:
        return None
    farthest = {1: 0}
    for d in range(most + 1):
        for k in range(-d, d + 1, 2):
            down = k == -d or (k != d and farthest[k - 1] < farthest[k + 1])
            x = farthest[k + 1] if down else farthest[k - 1] + 1
            y = x - k
            while x < n and y < m and a[x] == b[y]:
                x, y = x + 1, y + 1
            farthest[k] = x
            if x >= n and y >= m:
                return d
    return None


def similar(a: list[int], b: list[int]) -> bool:
    """Whether two texts, as word hashes, are near duplicates."""
    x, y = (Counter(zip(*(t[i:] for i in range(SHINGLE)))) for t in (a, b))
    shared = (x & y).total()
    if shared < SIMILARITY * (x.total() + y.total() - shared):
        return False
    return edits(a, b, int((1 - SIMILARITY) * (len(a) + len(b)))) is not None


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            text, found = sketches(block)
            rows = batch.column(0).slice(block.first).take(pa.array(text))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), SKETCHES).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([rows, lists], ["node", "sketches"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every shingle of each text (node, copy, text), and how many the text has."""
    for batch in batches:
        for block in blocks(batch.column(2)):
            hashes, text = shingles(block)
            size = np.bincount(text, minlength=len(block.bounds) - 1)[text]
            rows = pa.array(text + block.first)
            arrays = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(size)]
            arrays.append(pa.array(labelled(hashes, text).view(np.int64)))
            yield pa.RecordBatch.from_arrays(arrays, ["node", "copy", "size", "shingle"])


def _rare_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of `_rare_shingles`, from each text's size and the shingles that others have too, the rarest first."""
    for batch in batches:
        node, size, shared = batch.column(0), batch.column(1).to_numpy(), batch.column(2)
        lengths = shared.value_lengths().to_numpy()
        text = np.repeat(np.arange(len(batch)), lengths)
        shingle = shared.flatten().to_numpy()
        groups = 64 * PARITIES
        odd = np.bincount(text * groups + shingle % groups, minlength=len(batch) * groups) % 2 == 1
        parities = np.packbits(odd.reshape(-1, groups), axis=1).view(np.int64)
        # Shingles of one text only come before all others.
        left = np.cumsum(lengths)[text] - np.arange(len(text))
        rare = np.flatnonzero(left >= SIMILARITY * size[text] - 1e-6)
        text = text[rare]
        lists = pa.FixedSizeListArray.from_arrays(pa.array(parities[text].ravel()), PARITIES).cast(pa.list_(pa.int64()))
        arrays = [node.take(pa.array(text)), pa.array(size[text]), pa.array((size - lengths)[text]), lists]
        arrays += [pa.array(left[rare]), pa.array(shingle[rare])]
        yield pa.RecordBatch.from_arrays(arrays, ["node", "size", "single", "parities", "left", "shingle"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        # Word hashes as Python numbers take many times the text's memory, so only a few pairs have theirs at a time.
        for start in range(0, len(batch), PAIRS):
            sides = []
            for column in ("a_text", "b_text"):
                hashes = []
                for block in blocks(batch.column(column).slice(start, PAIRS)):
                    own, before = words(block)
                    hashes += [own[i:j].tolist() for i, j in zip(before, before[1:])]
                sides.append(hashes)
            linked += [similar(a, b) for a, b in zip(*sides)]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of all documents linked to it, directly or through others.

    Exact copies always share a class; NULL texts count as empty, and all
    empty texts are copies.  Texts under five words have no shingle and match
    exact copies only.  Rows with a repeated doc_id fall into one class.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    keys = [F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2")]
    copies = written(rows.select("doc_id", *keys), "text-keys")
    firsts = written(copies.groupBy("k1", "k2").agg(F.min("doc_id").alias("node")), "distinct-texts")
    sketched = rows.mapInArrow(_sketch_rows, "node long, sketches array<long>").join(firsts.select("node"), "node", "left_semi")
    buckets = written(sketched, "sketches").select("node", F.posexplode("sketches").alias("band", "sketch"))
    shared = buckets.groupBy("band", "sketch").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    buckets = written(buckets.join(shared.select("band", "sketch"), ["band", "sketch"]), "sketch-buckets")
    members = written(buckets.select("node").distinct(), "bucket-members")
    texts = written(joined_by_size(rows.withColumnRenamed("doc_id", "node"), members, "node", "left_semi"), "member-texts")

    classes = firsts.limit(0).select("node", F.col("node").alias("component"), F.lit(0.0).alias("kinship"))
    compared = rare = remaining = None
    for turn in range(ROUNDS + 3):
        if turn < ROUNDS:
            pairs = _picked_pairs(_classed(buckets, classes, "node", "component"), turn)
        elif turn == ROUNDS:
            buckets = _mixed_buckets(_classed(buckets, classes, "node", "component"))
            rare = _rare_shingles(buckets.where(F.col("n") > SMALL), texts)
            pairs = _central_pairs(_classed(rare, classes, "node", "component"))
        else:
            if remaining is None:
                near = _small_bucket_pairs(_classed(buckets.where(F.col("n") <= SMALL), classes, "node", "component"))
                far = _overlapping_pairs(_classed(rare, classes, "node", "component"))
                remaining = written(near.unionByName(far).distinct(), "remaining-pairs")
            pairs = _classed(_classed(remaining, classes, "a", "a_class"), classes, "b", "b_class").where("a_class <> b_class")
            if turn == ROUNDS + 1:
                between = Window.partitionBy(F.least("a_class", "b_class"), F.greatest("a_class", "b_class"))
                pairs = pairs.withColumn("nth", F.row_number().over(between.orderBy(F.xxhash64("a", "b")))).where(F.col("nth") <= FEW)
            pairs = pairs.select("a", "b")
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        sides = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")
        sides = sides.join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b")
        found = written(sides.mapInArrow(_compared, "a long, b long, linked boolean"), "compared-pairs")
        compared = found if compared is None else compared.unionByName(found)
        if found.where("linked").isEmpty():
            continue
        classes = connected_components(compared.where("linked")).withColumn("kinship", F.lit(0.0))
        if turn + 1 < ROUNDS:
            both = compared.select(F.explode(F.array("a", "b")).alias("node"), F.col("linked").cast("double").alias("linked"))
            classes = classes.drop("kinship").join(both.groupBy("node").agg(F.avg("linked").alias("kinship")), "node")
        classes = written(classes, "classes")
    located = copies.join(firsts, ["k1", "k2"]).join(classes, "node", "left")
    return located.select("doc_id", F.coalesce("component", "node").alias("class_id"))


def _classed(rows: DataFrame, classes: DataFrame, node: str, name: str) -> DataFrame:
    """`rows` with the class of `node` as `name`, and its kinship; a text without links is its own class."""
    found = classes.select(F.col("node").alias(node), F.col("component").alias(name), "kinship")
    return rows.drop("kinship").join(found, node, "left").withColumn(name, F.coalesce(name, node))


def _picked_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Pairs (a < b) of one member of each bucket and its members of other classes.

    Preferred is a member that most of its partners were linked to: it is
    close to the text that the others were made from.
    """
    order = F.struct(-F.round(F.coalesce("kinship", F.lit(0.0)), 1), F.xxhash64(F.lit(turn), "node"), "node", "component")
    picks = members.groupBy("band", "sketch").agg(F.min(order).alias("pick"))
    picks = picks.select("band", "sketch", F.col("pick.node").alias("other"), F.col("pick.component").alias("own"))
    return _ordered(members.join(picks, ["band", "sketch"]).where("component <> own"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """Members (band, sketch, node) of the buckets that hold several classes, and how many the bucket has."""
    members = written(members.select("band", "sketch", "node", "component").distinct(), "classed-members")
    sizes = members.groupBy("band", "sketch").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    sizes = sizes.where("low < high").select("band", "sketch", "n")
    return written(members.drop("component").join(sizes, ["band", "sketch"]), "mixed-buckets")


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    """All pairs (a < b) of different classes that share a bucket."""
    others = members.select("band", "sketch", F.col("node").alias("other"), F.col("component").alias("own"))
    return _ordered(members.join(others, ["band", "sketch"]).where("node < other and component <> own"))


def _rare_shingles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text of `members`: any text of a similarity of SIMILARITY shares one of them.

    `left` counts a shingle and those after it, `single` those that no other
    text has, and `parities` sums up which of the others the text has.
    """
    nodes = written(members.select("node").distinct(), "large-bucket-members")
    rows = joined_by_size(texts, nodes, "node", "left_semi").select("node", F.xxhash64("text").alias("copy"), "text")
    every = written(rows.mapInArrow(_shingle_rows, "node long, copy long, size long, shingle long"), "member-shingles")
    counts = every.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = every.join(counts, "shingle").groupBy("node", "copy", "size").agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("shared"))
    columns = "node long, size long, single long, parities array<long>, left long, shingle long"
    return written(ordered.select("node", "size", "shared.shingle").mapInArrow(_rare_rows, columns), "rare-shingles")


def _central_pairs(rare: DataFrame) -> DataFrame:
    """Pairs (a < b) of each shingle's texts and the one of them that has most in common with others."""
    order = F.struct(-F.round(F.col("left") / F.col("size"), 2), F.xxhash64("node"))
    row = F.struct(*[c for c in rare.columns if c != "shingle"])
    picks = rare.groupBy("shingle").agg(F.min_by(row, order).alias("pick")).select("shingle", "pick.*")
    return _possible_pairs(picks, rare)


def _overlapping_pairs(rare: DataFrame) -> DataFrame:
    """All pairs (a < b) of different classes that can have a similarity of SIMILARITY."""
    # Most texts of a shingle may be in one class: the others are compared with all, these not with each other.
    classes = rare.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
    classes = classes.agg(F.count("*").alias("classes"), F.max(F.struct("n", "component"))["component"].alias("main"))
    outside = rare.join(classes.where("classes > 1"), "shingle").where("component <> main").drop("main", "classes")
    return _possible_pairs(outside, rare)


def _possible_pairs(some: DataFrame, rare: DataFrame) -> DataFrame:
    """Pairs (a < b) of different classes that share a shingle and can have a similarity of SIMILARITY."""
    columns = {"node": "other", "component": "own", "size": "other_size", "left": "other_left", "single": "other_single", "parities": "other_parities"}
    both = F.col("size") + F.col("other_size")
    shared = F.least("left", "other_left") * (1 + SIMILARITY) >= SIMILARITY * both - 1e-6
    # A group of which one text has an odd number of shingles and the other an even one holds at least one difference.
    odd = [F.bit_count(F.col("parities")[i].bitwiseXOR(F.col("other_parities")[i])) for i in range(PARITIES)]
    differing = sum(odd, F.col("single") + F.col("other_single")) * (1 + SIMILARITY) <= (1 - SIMILARITY) * both + 1e-6
    return _ordered(some.join(rare.withColumnsRenamed(columns), "shingle").where("component <> own").where(shared & differing))
