"""Exact token counts of texts, without keeping any token.

Texts are cut where the tokenizer never joins two sides: at white space for
tokenizers that drop it, and before a lone space for byte-level ones that
keep it with the next word.  The counts of the pieces add up to the count of
the whole text, so a text of any length needs no long encoding, and a piece
seen before costs one lookup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces longer than this are counted each time, so that the table of known pieces stays small.
KEPT_CHARS = 64
KEPT_PIECES = 1_000_000
BATCH_BYTES = 1 << 20
BEFORE_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")


class PieceCounter:
    """Token counts by piece; unknown pieces are encoded in batches of about equal bytes."""

    def __init__(self, tokenizer_json: str, drops_space: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_space = drops_space
        self.known = {"": 0}

    def pieces(self, text: str) -> list[str]:
        if self.drops_space:
            return text.replace("\n", " ").split(" ")
        return BEFORE_LONE_SPACE.split(text)

    def learn(self, unknown: set[str], into: dict[str, int]) -> None:
        batch, size = [], 0
        for piece in unknown:
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES:
                self._encode(batch, into)
                batch, size = [], 0
        self._encode(batch, into)

    def _encode(self, batch: list[str], into: dict[str, int]) -> None:
        if batch:
            encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            into.update(zip(batch, map(len, encoded)))

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.known) > KEPT_PIECES:
            self.known = {"": 0}
        out = []
        for text in texts:
            pieces = self.pieces(text or "")
            unknown = {p for p in set(pieces) if p not in self.known}
            counts = self.known
            if unknown:
                long = {p for p in unknown if len(p) > KEPT_CHARS}
                self.learn(unknown - long, self.known)
                if long:
                    self.learn(long, extra := {})
                    counts = self.known | extra if len(pieces) > len(self.known) else _Either(extra, self.known)
            out.append(sum(map(counts.__getitem__, pieces)))
        return out


class _Either:
    """Looks a piece up in one dict, then in another."""

    def __init__(self, first: dict[str, int], second: dict[str, int]):
        self.first, self.second = first, second

    def __getitem__(self, piece: str) -> int:
        return self.first[piece] if piece in self.first else self.second[piece]


def token_counts(
    docs: DataFrame, tokenizer_json: str, limit: int = 2048, drops_space: bool = True
) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) of every text.

    `tokenizer_json` is the content of a `tokenizers` file; no begin, end or
    added special tokens count, and special strings inside a text are handled
    as the tokenizer does by default.  A NULL text counts as empty: 0 tokens.
    Repeated rows each give a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = PieceCounter(shared.value, drops_space)
        for batch in batches:
            n = pa.array(counter.count(batch.column(2).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = dict(docs.dtypes)["doc_id"]
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
