"""Token counts of whole texts under a byte-level BPE vocabulary, without producing ids.

A pre-token has as many tokens as it has bytes, less the merges that apply.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionframe.llm.bytepairs import PRE_TOKEN, Memo, merge, pair, stretches


def _byte_of_letter() -> dict[str, int]:
    """The published letters that stand for bytes in vocabulary files: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_merges(path: str) -> tuple[dict[int, int], list[str]]:
    """The merges of a tokenizer's JSON file, and the special strings that count as one token.

    Bytes are the symbols 0 to 255; the merge of rank r makes symbol 256 + r.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    symbols = _byte_of_letter()
    ranks = {}
    for rank, merged in enumerate(spec["model"]["merges"], start=256):
        a, b = merged.split(" ") if isinstance(merged, str) else merged
        ranks[pair(symbols[a], symbols[b])] = rank
        symbols[a + b] = rank
    return ranks, [t["content"] for t in spec["added_tokens"]]


class Counter:
    """Counts tokens by the merges of a tokenizer file; remembers pre-tokens from task to task."""

    def __init__(self, path: str):
        self.ranks, self.special = read_merges(path)
        self.pieces = Memo(self.count_piece)

    def count_piece(self, piece: str) -> int:
        symbols = list(piece.encode())
        return len(symbols) - merge(symbols, self.ranks)

    def count_stretch(self, stretch: str) -> int:
        return sum([self.pieces[piece] for piece in PRE_TOKEN.findall(stretch)])

    def count(self, text: str, known: Memo, special: int = 0) -> int:
        """Tokens of a text, split at the special strings from number `special` on; `known` remembers stretches."""
        if special == len(self.special):
            return sum(sum([known[stretch] for stretch in block]) for block in stretches(text))
        parts = text.split(self.special[special])
        return len(parts) - 1 + sum(self.count(part, known, special + 1) for part in parts)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of each whole text.

    Reads `doc_id` and `text`; a null text counts as empty and has no tokens.
    Special strings inside a text count as one token each.  Returns per row
    doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > `limit`).
    The tokenizer file is read on the driver only.
    """
    counter = docs.sparkSession.sparkContext.broadcast(Counter(tokenizer_path))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memo(counter.value.count_stretch)
        for batch in batches:
            found = [counter.value.count(text.as_py() or "", known) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(found, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (sized.mapInArrow(counts, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
