"""Document quality by weak supervision: simple rules vote, and their agreement shows how far to trust each.

No rule decides alone.  Each votes for or against a text, or abstains.  From
how often each pattern of votes occurs, expectation-maximisation estimates how
often every rule is right about good and about bad texts, without any labels;
a text is kept if the votes then make good quality the likelier case.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: What a written-out sentence ends with.
ENDS = ".!?…。！？\"'”’»)"

#: Conditions on the signals under which a rule votes against a text and for it; in between it abstains.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    "repetition": ("n_repeat_words > 0.25 * n_words", "n_repeat_words < 0.05 * n_words"),
    "repeated lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 and n_lines > 3"),
    "capitals": ("n_capitals > 0.3 * n_letters", "n_capitals < 0.1 * n_letters"),
    "letters": ("n_letters < 0.9 * word_chars", "n_letters > 0.93 * word_chars"),
    "word length": ("word_chars / n_words not between 3 and 12", "word_chars / n_words between 4 and 9"),
    "sentences": ("n_ended_lines < 0.3 * n_lines", "n_ended_lines > 0.9 * n_lines"),
}

#: Estimates stop at a change below this, or after so many rounds.
CHANGE, MOST_ROUNDS = 1e-3, 50


def _once(*columns: Column) -> Column:
    """The columns as the fields of `s`, worked out once however often they are used."""
    return F.explode(F.array(F.struct(*columns))).alias("s")


def text_signals(docs: DataFrame) -> DataFrame:
    """doc_id and what is counted in each whole text; a NULL text counts as empty.

    word_chars: characters in words; n_symbols: characters of SYMBOLS;
    n_lines: lines with a word; n_dup_lines: those equal to an earlier one;
    n_repeat_words: words in a window of three that the text holds more than
    once, which are told apart by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: line.rlike(WORD)
    # Characters are counted by looking for the rare ones: every match costs much more than passing one by.
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    words = docs.select(
        "doc_id",
        count(f"[{SYMBOLS}]").alias("n_symbols"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"[^\p{L}\x20\x09-\x0D]").alias("n_others"),
        _once(
            F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
            F.filter(F.split(text, "\n", -1), has_word).alias("lines"),
        ),
    )
    word_chars = F.length(F.array_join("s.words", "")).cast("long")
    word = lambda i: F.get("s.words", i)
    windows = F.transform("s.words", lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2)))
    n_words, n_lines = F.size("s.words"), F.size("s.lines")
    last = lambda line: F.substring(F.rtrim(line, F.lit(" \t\x0b\x0c\r")), -1, 1)
    ended = F.filter("s.lines", lambda line: last(line).isin(*ENDS))
    counted = ["doc_id", "n_symbols", "n_capitals"]
    hashed = words.select(
        *counted,
        word_chars.alias("word_chars"),
        (word_chars - F.col("n_others")).alias("n_letters"),
        n_words.cast("long").alias("n_words"),
        n_lines.cast("long").alias("n_lines"),
        (n_lines - F.size(F.array_distinct("s.lines"))).cast("long").alias("n_dup_lines"),
        F.size(ended).cast("long").alias("n_ended_lines"),
        _once(F.slice(windows, F.lit(1), F.greatest(n_words - 2, F.lit(0))).alias("windows")),
    )
    counted += ["word_chars", "n_letters", "n_words", "n_lines", "n_dup_lines", "n_ended_lines"]
    # Equal windows are neighbours once sorted.  Most texts repeat none, and need no sorting.
    repeats = F.size(F.array_distinct("s.windows")) < F.size("s.windows")
    placed = F.sort_array(F.transform("s.windows", lambda hash, at: F.struct(hash.alias("hash"), at.alias("at"))))
    sorted_ = hashed.select(*counted, _once(F.when(repeats, placed).alias("windows")))
    rest = lambda name: F.slice(name, F.lit(2), F.greatest(F.size(name), F.lit(0)))
    both = F.zip_with("s.windows", rest("s.windows"), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(both, lambda pair: pair.isNotNull()))))
    repeated = sorted_.select(*counted, _once(places.alias("places")))
    new_words = F.zip_with("s.places", rest("s.places"), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    total = F.aggregate(new_words, F.lit(0), lambda sum_, n: sum_ + n)
    return repeated.select(*counted, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


@dataclass
class RuleModel:
    """Share of good texts, and how often each rule is right when it votes on a good text and on a bad one."""

    good: float
    right_on_good: dict[str, float]
    right_on_bad: dict[str, float]

    def quality(self, vote: dict[str, Column]) -> Column:
        """Probability that a text is good, given each rule's vote: 1 for, -1 against, 0 for none."""
        odds = F.lit(log(self.good / (1 - self.good)))
        for rule, cast in vote.items():
            a, b = self.right_on_good[rule], self.right_on_bad[rule]
            odds += F.when(cast > 0, log(a / (1 - b))).when(cast < 0, log((1 - a) / b)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame, rules: list[str]) -> RuleModel:
    """The model that explains best how often each pattern of votes occurs; `votes` has a column for each rule.

    Patterns are counted first, so each round reads a small table: at most
    three to the power of the number of rules.  Without texts, the first guess stays.
    """
    counts = votes.groupBy(*[F.col(f"`{r}`") for r in rules]).agg(F.count("*").alias("n"))
    patterns = written(counts, "vote-patterns").coalesce(1)
    vote = {r: F.col(f"`{r}`") for r in rules}
    # A text can be bad in one way only, so most rules miss most bad texts.
    model = RuleModel(0.8, dict.fromkeys(rules, 0.98), dict.fromkeys(rules, 0.3))
    for _ in range(MOST_ROUNDS):
        weighed = patterns.withColumn("good", F.col("n") * model.quality(vote)).withColumn("bad", F.col("n") - F.col("good"))
        sums = [F.sum("good"), F.sum("n")]
        for cast in vote.values():
            for weight, right in (("good", cast > 0), ("bad", cast < 0)):
                sums += [F.sum(F.when(which, F.col(weight))) for which in (right, cast != 0)]
        found = [x or 0 for x in weighed.agg(*sums).first()]
        # One more vote on either side keeps every share between 0 and 1.
        shares = [(right + 1) / (all_ + 2) for right, all_ in zip(found[::2], found[1::2])]
        if not found[1]:
            break
        new = RuleModel(shares[0], dict(zip(rules, shares[1::2])), dict(zip(rules, shares[2::2])))
        old, model = model, new
        change = [abs(a - b) for a, b in zip(old.right_on_good.values(), new.right_on_good.values())]
        change += [abs(a - b) for a, b in zip(old.right_on_bad.values(), new.right_on_bad.values())]
        if max(change) < CHANGE:
            break
    return model


def judge_quality(docs: DataFrame, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """doc_id, the signals of `text_signals`, and `quality`: how likely the text is good, from 0 to 1.

    `rules` has the form of RULES.  Every row of `docs` gives one row, also repeated ones;
    further columns play no part.  On an empty text no rule votes.
    """
    vote = lambda against, for_: F.when(F.col("n_words") == 0, 0).when(F.expr(against), -1).when(F.expr(for_), 1).otherwise(0)
    voted = written(text_signals(docs).select("*", *[vote(*sides).cast("tinyint").alias(r) for r, sides in rules.items()]), "quality-votes")
    model = fit_rules(voted, list(rules))
    return voted.withColumn("quality", model.quality({r: F.col(f"`{r}`") for r in rules})).drop(*rules)
