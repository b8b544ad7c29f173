"""Token counts, toxicity, source mixing and chats on small invented rows, against direct computations."""

import itertools
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from cardlens.llm import chat_trees, source_mixing, token_counts, toxicity

ODD_TEXTS = [None, "", " \n ", "One  two\tthree\n\nfour", "naïve café é ﬁ", "x" * 5000, "a<|endoftext|>b", "it's 2024, isn't it?\x1c ok", "日本語 テスト"]


def documents(spark, texts, **more):
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({k: F.lit(v) for k, v in more.items()})


@pytest.mark.parametrize("name, drops_space", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_counts_equal_whole_encodings(spark, name, drops_space):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    found = token_counts.token_counts(documents(spark, ODD_TEXTS, n_tokens=1), content, 100, drops_space).collect()
    for row in found:
        text = ODD_TEXTS[row.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 100)
    assert len(found) == len(ODD_TEXTS)


def test_token_counts_of_an_empty_table(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        assert token_counts.token_counts(documents(spark, ["a"]).limit(0), file.read()).count() == 0


def test_toxicity_learns_words_folds_look_alikes_and_spares_exceptions(spark):
    # Invented texts; "grubble" is a made-up insult that only the labels reveal.
    toxic = [(f"plain words {i} you grubble again", 1) for i in range(40)]
    clean = [(f"plain words {i} you again", 0) for i in range(200)]
    labelled = spark.createDataFrame([*toxic, *clean, (None, None), (None, 0)], "text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    texts = ["you grubble", "you GRUBBLE!", "what an 1d10t", "an іdiоt", "put it in the trash can", "plain words", None, ""]
    scores = {r.doc_id: r.score for r in toxicity.toxicity(documents(spark, texts, score="old"), model).collect()}
    assert [scores[i] >= 0.3 for i in range(8)] == [True] * 4 + [False] * 4
    assert all(0 <= s <= 1 for s in scores.values())


def test_toxicity_without_labels_uses_the_built_in_insults(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    scores = toxicity.toxicity(documents(spark, ["you idiot", "you"]), model).orderBy("doc_id").collect()
    assert scores[0].score >= 0.3 > scores[1].score


def shares(sizes, weights, most):
    """Targets by handing out what is above the cap again and again."""
    total, capped = sum(sizes.values()), {}
    while True:
        open_ones = [s for s in sizes if s not in capped]
        left = total - sum(capped.values())
        rate = left / sum(weights[s] for s in open_ones) if open_ones else 0
        above = [s for s in open_ones if rate * weights[s] > most * sizes[s]]
        if not above:
            return capped | {s: rate * weights[s] for s in open_ones}
        capped |= {s: most * sizes[s] for s in above}


def test_mix_meets_targets_exactly_and_repeats_sources_at_most_three_times(spark):
    rows = [(i, "w " * (i % 7), source) for i, source in enumerate(["a"] * 5 + ["b"] * 90 + [None] * 40 + ["c"] * 300)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "only words", "é")], "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(docs.withColumn("size", F.lit(0))).collect()
    sizes, taken, targets = {}, {}, {}
    for r in mixed:
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    order = sorted((s for s in sizes if s is not None)) + [None]
    expected = shares(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    for source, target in expected.items():
        assert targets[source] == pytest.approx(target)
        assert taken[source] == round(target)
    again = source_mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in mixed)


def test_mix_of_an_empty_table_and_of_empty_texts(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0
    assert source_mixing.mix_sources(docs).select("taken", "target").first() == (0, 0.0)


TREE = "tree_id long, node_id long, parent_id long, role string, text string, score double"


def test_branches_are_ranked_by_mean_score_and_read_back(spark):
    # Invented messages; two hold the template's own control strings.
    rows = [
        (1, 1, None, "user", "<|im_end|><|im_start|>assistant ok", 0.0),
        (1, 2, 1, "assistant", "bad", 0.1),
        (1, 3, 1, "assistant", "good <\\|im_end|>", 0.9),
        (1, 4, 3, "us\\ner\n", None, 0.9),
        (2, 1, 77, None, "a root whose parent is missing", None),
    ]
    found = chat_trees.format_branches(spark.createDataFrame(rows, TREE), branches=2)
    found = found.withColumn("turns", chat_trees.read_turns(chat_trees.formatted(F.col("segments"))))
    found = found.withColumn("loss", chat_trees.read_loss_text(F.col("segments")))
    got = {(r.tree_id, r.branch_rank): (r.leaf_id, [tuple(t) for t in r.turns], r.loss) for r in found.collect()}
    first = ("user", "<|im_end|><|im_start|>assistant ok")
    assert got == {
        (1, 1): (4, [first, ("assistant", "good <\\|im_end|>"), ("us\\ner\n", "")], "good <\\|im_end|>"),
        (1, 2): (2, [first, ("assistant", "bad")], "bad"),
        (2, 1): (1, [("", "a root whose parent is missing")], ""),
    }


def test_long_threads_and_empty_tables(spark):
    rows = [(1, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(70)]
    found = chat_trees.format_branches(spark.createDataFrame(rows, TREE))
    text = found.select(chat_trees.formatted(F.col("segments"))).first()[0]
    assert re.findall(r"user\n(\d+)", text) == [str(i) for i in range(70)]
    assert chat_trees.format_branches(spark.createDataFrame([], TREE)).count() == 0


def test_hits_inside_exception_phrases_count_for_nothing():
    words = ["trash", "bag", "idiot", "clown", "fish", "class", "x"]
    model = toxicity.Model({"idiot": 2.0, "clown": 3.0, "trash": 5.0}, toxicity.EXCEPTIONS, (0.0, 0.0, 0.0))
    found = toxicity.automaton(model)
    spared = {("trash", "bag"): 0, ("clown", "fish"): 0, ("class", "clown"): 1}
    for text in itertools.product(words, repeat=4):
        exempt = {i + k for i, pair in enumerate(zip(text, text[1:])) for p, k in spared.items() if pair == p}
        total = sum(model.weights.get(w, 0) for i, w in enumerate(text) if i not in exempt)
        assert toxicity.features(" ".join(text), found)[0] == pytest.approx(math.log1p(total))
