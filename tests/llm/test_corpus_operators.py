"""Duplicates, repeats, leaks, scores, pages and vectors on small invented rows, against brute force."""

import functools
import hashlib
import math
import pathlib
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardlens.llm import decontamination, html_extraction, katz_scoring, order_minhash, repeated_spans, vantage_trees
from cardlens.llm.components import connected_components
from cardlens.outputs import work_dir

LETTERS = "abcdefghijklmnop"


def invented(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(LETTERS, k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Texts with exact and near copies, shared passages, repetitions and odd ones; all invented."""
    base = [invented(120, s) for s in range(12)]
    near = [base[0][:60] + ["changed"] + base[0][61:], base[1][:-1], base[0] + ["end"]]
    passage = invented(60, 99)
    shared = [base[5][:40] + passage + base[6][:50], passage + base[7][:30], base[8][:10] + passage]
    out = [" ".join(t) for t in base + near + shared]
    out += [out[3], out[3], "no no " * 80, "é" * 150, "", None, "short one", "short one", "a b c d e"]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_duplicate_classes_equal_all_pairs(docs, texts):
    shingles = [Counter(zip(*((t or "").split()[i:] for i in range(5)))) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = (shingles[i] & shingles[j]).total()
            every = (shingles[i] | shingles[j]).total()
            if (texts[i] or "") == (texts[j] or "") or (every and shared >= 0.8 * every):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    assert {r.doc_id: r.class_id for r in order_minhash.duplicate_classes(docs).collect()} == dict(enumerate(group))


def test_pairs_hidden_in_a_family_of_less_similar_texts_are_linked(spark):
    """Invented form letters, 0.75 similar to each other, some of them with a closer copy."""
    letter, rows = invented(240, 300), []
    for i in range(300):
        rows.append(letter + invented(38, 1000 + i))
    for i in range(0, 300, 10):
        rows.append(rows[i][:-19] + invented(19, 2000 + i))
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in order_minhash.duplicate_classes(frame).collect()}
    assert found == {i: i if i < 300 else (i - 300) * 10 for i in range(330)}


def test_pairs_of_a_large_family_of_edited_copies_do_not_grow_with_its_square(spark, monkeypatch):
    """Copies of one invented text with three words changed, most of them too different from each other."""
    rng, base, texts = random.Random(5), invented(150, 400), []
    for i in range(300):
        text = list(base)
        for at in rng.sample(range(150), 3):
            text[at] = f"changed{i}x{at}"
        texts.append(text)
    frame = order_minhash.written(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), "texts")
    made, ordered = [], order_minhash._ordered
    monkeypatch.setattr(order_minhash, "_ordered", lambda pairs: made.append(pairs.count()) or ordered(pairs))
    found = {r.doc_id: r.class_id for r in order_minhash.duplicate_classes(frame).collect()}
    group = list(range(300))
    for b in range(300):
        for a in range(b):
            if group[a] != group[b] and order_minhash.similar(texts[a], texts[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert found == dict(enumerate(group))
    assert sum(made) < 300 * 50


def test_no_similar_pair_is_ruled_out_by_its_rare_shingles(spark):
    """Copies of one invented text with up to eight words changed, against all pairs."""
    rng, base, texts = random.Random(6), invented(150, 500), []
    for i in range(80):
        text = list(base)
        for at in rng.sample(range(150), i % 9):
            text[at] = rng.choice(base)
        texts.append(text)
    frame = order_minhash.written(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "node long, text string"), "texts")
    rare = order_minhash._rare_shingles(frame, frame).withColumn("component", F.col("node"))
    found = {(r.a, r.b) for r in order_minhash._overlapping_pairs(rare).collect()}
    hashes = [[hash(w) for w in t] for t in texts]
    similar = {(a, b) for a in range(80) for b in range(a + 1, 80) if texts[a] != texts[b] and order_minhash.similar(hashes[a], hashes[b])}
    assert similar and similar <= found
    assert len(found) < 1.5 * len(similar)


def test_reordered_text_is_no_near_duplicate():
    words = list(range(200))
    assert order_minhash.similar(words, words[:50] + [999] + words[51:])
    assert not order_minhash.similar(words, words[100:] + words[:100])


def test_comparing_a_large_batch_of_pairs_takes_little_memory():
    """Invented texts: the word hashes of a whole batch as Python numbers would take over 40 MB."""
    text = " ".join(invented(300, 1))
    pairs = pa.RecordBatch.from_pydict({"a": [1] * 2000, "b": [2] * 2000, "a_text": [text] * 2000, "b_text": [text, None] * 1000})
    next(order_minhash._compared(iter([pairs.slice(0, 2)])))  # fills the caches
    tracemalloc.start()
    found = next(order_minhash._compared(iter([pairs])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["linked"].to_pylist() == [True, False] * 1000
    assert most < 24e6


@pytest.mark.parametrize("task_links", [1 << 19, 10])
def test_components_of_a_long_chain(spark, monkeypatch, task_links):
    monkeypatch.setattr("cardlens.llm.components.TASK_LINKS", task_links)
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_comparing_a_large_group_of_runs_takes_little_memory():
    """Invented bytes: a million strings, of which the first and the last run share 51, far apart in the group."""
    letters = np.random.default_rng(0).integers(97, 123, (10_000, 300), np.uint8)
    letters[-1, 50:] = letters[0, 20:270]
    group = pa.table({"run": range(10_000), "bytes": pa.array([r.tobytes() for r in letters], pa.binary())})
    repeated_spans._compare(group.slice(0, 5_000))  # fills the caches
    tracemalloc.start()
    found = repeated_spans._compare(group)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pydict() == {"run": [0, 9_999], "from": [20, 50], "to": [270, 300]}
    assert most < 60e6


def test_removed_bytes_equal_brute_force(docs, texts):
    data = [(t or "").encode() for t in texts]
    n = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    for row in repeated_spans.remove_repeats(docs).collect():
        b = data[row.doc_id]
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 199):
            if n[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(b), int(gone.sum()), spans)
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(kept).digest()


def direct_model(learned, order):
    """The probability of a word after others, by recursion over plain dictionaries, and the words' counts."""
    counts = [Counter(tuple(t[i : i + k]) for t in learned for i in range(len(t) - k + 1)) for k in range(1, order + 1)]
    shares = [katz_scoring.discounts(Counter(n.values())) for n in counts]
    left = lambda k, c: c - 0.5 if c > 5 else c * shares[k][c]
    total = sum(counts[0].values())
    unseen = 1 - sum(left(0, c) for c in counts[0].values()) / total
    after = defaultdict(dict)
    for k, found in enumerate(counts[1:], 1):
        for words, c in found.items():
            after[words[:-1]][words[-1]] = left(k, c) / counts[k - 1][words[:-1]]

    @functools.cache
    def weight(before):
        return (1 - sum(after[before].values())) / (1 - sum(likely(before[1:], w) for w in after[before]))

    def likely(before, word):
        if not before:
            return left(0, counts[0][word,]) / total if (word,) in counts[0] else unseen
        if before not in after:
            return likely(before[1:], word)
        return after[before].get(word) or weight(before) * likely(before[1:], word)

    return likely, counts[0], after


@pytest.mark.parametrize("order, frequent", [(1, 1 << 20), (2, 1 << 20), (2, 7), (3, 40)])
def test_scores_equal_a_direct_model_and_add_up_to_one(docs, texts, order, frequent):
    from pyspark.sql import functions as F

    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    likely, n, after = direct_model([t for i, t in enumerate(tokens) if i % 3], order)
    total = sum(n.values())
    for before in list(after)[:20] + list(after)[-20:]:
        assert sum(likely(before, w) for w, in n) + likely(before, None) == pytest.approx(1)
    for row in katz_scoring.katz_scores(docs, F.col("doc_id") % 3 != 0, order, frequent).collect():
        own = tokens[row.doc_id]
        score = sum(math.log10(likely(tuple(own[max(0, i - order + 1) : i]), w)) for i, w in enumerate(own))
        base = sum(math.log10((n[w,] + 1) / (total + len(n) + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum((w,) in n for w in own), total)
        assert (row.score, row.base_score) == (pytest.approx(score), pytest.approx(base))


def test_repeated_rows_and_ids_are_scored_by_their_own_text(spark):
    from pyspark.sql import functions as F

    rows = [(1, "a b a b"), (1, "a b a b"), (1, "c"), (2, None), (3, "a b a b")]
    scored = katz_scoring.katz_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 3)
    found = sorted((r.doc_id, r.n_tokens, round(r.score, 9)) for r in scored.collect())
    assert [r[:2] for r in found] == [(1, 2), (1, 5), (1, 5), (2, 1), (3, 5)]
    assert found[1] == found[2] and found[2][2] == found[4][2]


def test_scoring_writes_less_than_a_few_times_the_texts(spark):
    """Invented texts of mostly rare words; tables of their words and word pairs take many times the texts' own size."""
    rng = random.Random(2)
    rows = [(i, " ".join(str(rng.randrange(10**6)) for _ in range(500))) for i in range(1000)]
    folder = pathlib.Path(work_dir(spark).removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in folder.rglob("*.parquet"))
    before = size()
    scores = katz_scoring.katz_scores(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), F.col("doc_id") % 7 != 2)
    assert scores.count() == 1000
    assert size() - before < 3.5 * sum(len(t) for _, t in rows)


def test_scores_without_training_rows(docs):
    from pyspark.sql import functions as F

    row = katz_scoring.katz_scores(docs, F.lit(False)).first()
    assert (row.n_known, row.train_tokens, row.score) == (0, 0, 0.0)


def test_leaks_are_found_word_for_word_and_reworded(spark, docs):
    item = invented(40, 507)
    changed = item[:10] + ["other"] + item[11:30] + item[31:]
    rows = [(1000, " ".join(invented(90, 70) + item + invented(50, 71))), (1001, " ".join(invented(30, 72) + changed)), (1002, None)]
    every = docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(invented(30, 508))), (3, None), (4, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.common_share for r in decontamination.benchmark_matches(every, items).collect()}
    assert found == {(1000, 1): 1.0, (1001, 1): pytest.approx(38 / 40)}
    assert decontamination.benchmark_matches(every, items.limit(0)).count() == 0


def test_common_words_by_dynamic_programming():
    rng = random.Random(3)
    for _ in range(50):
        a, b = rng.choices(range(6), k=rng.randint(0, 30)), rng.choices(range(6), k=rng.randint(0, 30))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontamination.common_words(a, b) == table[-1][-1]


PAGE = """<html><head><title>t</title><script>x("</p>")</script></head><body><nav><a>Home</a></nav>
<div>Our   site</div><div class="ad">Buy</div><h1>Title {0} &amp; more</h1><p>First <b>part</b> {0}<br>two<p>Second {1}
<form>mail</form><ul><li>item {0}</ul><div id=comments>Nice!</div><footer>&copy; us</footer><p"""


def test_pages_lose_marked_and_constant_blocks(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i, i * i)) for i in range(12)]
    rows += [(50, None, None), (51, "http://b.example/", "<p>alone"), (52, "nonsense", "<main><p>a<aside>b</aside></main><p>c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_extraction.extract_main_text(pages).collect()}
    for i in range(12):
        text = f"Title {i} & more\n\nFirst part {i} two\n\nSecond {i * i}\n\nitem {i}"
        assert found[i] == (text, len(text))
    assert [found[i][0] for i in (50, 51, 52)] == ["", "alone", "a"]


def nearest_of_all(vectors, queries, k=20):
    out = {}
    for q in queries:
        scores = (vectors * vectors[q]).sum(axis=1)
        out[q] = [i for i in np.lexsort((np.arange(len(vectors)), -scores)).tolist() if i != q][:k]
    return out


def found_neighbours(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vantage_trees.nearest_vectors(frame, frame.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    return found


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8)) * rng.uniform(0.5, 2, size=(600, 1))
    vectors[100:160] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [1.0, None] + [0.0] * 6), (903, [float("nan")] * 8)]
    assert found_neighbours(spark, rows + odd) == nearest_of_all(vectors, range(0, 600, 20))


def test_equal_scores_of_different_vectors_go_to_the_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "LEAF_ROWS", 16)
    rng = np.random.default_rng(2)
    vectors = np.column_stack([np.ones(400), rng.integers(-9, 9, size=(400, 5))])
    vectors[::20, 1:] = 0  # every query scores 1 with all others
    assert found_neighbours(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]) == nearest_of_all(vectors, range(0, 400, 20))


def test_a_very_long_vector_hides_no_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "LEAF_ROWS", 16)
    vectors = np.random.default_rng(3).normal(size=(400, 8))
    vectors[7] *= 1e9
    assert found_neighbours(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]) == nearest_of_all(vectors, range(0, 400, 20))
