"""Byte-level BPE encoding and decoding of whole texts.

A pre-token is looked up in two tiers.  A minimal perfect hash over the
vocabulary resolves those that are tokens themselves with one probe; the rest
are merged from single bytes with a heap over a linked list.  The tables are
built once from the rank file and broadcast; their size is the vocabulary's.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionframe.llm.bytepairs import PRE_TOKEN, Memo, merge, pair, stretches


class PerfectHash:
    """A minimal perfect hash from byte strings to 0..n-1, with the strings kept for an exact check.

    Keys fall into buckets.  From the fullest bucket on, each gets the first
    displacement that sends all its keys to free slots; buckets of one key
    point at a free slot directly, as a negative displacement.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.slots: list[bytes | None] = [None] * n
        self.moves = [0] * max(1, n // 2)
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in self.moves]
        for key in keys:
            h = _hash(key)
            buckets[h % len(buckets)].append((h, key))
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        single = next((i for i, b in enumerate(order) if len(buckets[b]) < 2), len(order))
        for b in order[:single]:
            move = 0
            while True:
                spots = {_slot(h, move, n) for h, _ in buckets[b]}
                if len(spots) == len(buckets[b]) and all(self.slots[s] is None for s in spots):
                    break
                move += 1
            self.moves[b] = move
            for h, key in buckets[b]:
                self.slots[_slot(h, move, n)] = key
        free = (s for s in range(n) if self.slots[s] is None)
        for b in order[single:]:
            for (_, key), s in zip(buckets[b], free):
                self.moves[b] = -s - 1
                self.slots[s] = key

    def find(self, key: bytes) -> int | None:
        """The key's slot, or None for a string that is not a key."""
        if not self.slots:
            return None
        h = _hash(key)
        move = self.moves[h % len(self.moves)]
        slot = -move - 1 if move < 0 else _slot(h, move, len(self.slots))
        return slot if self.slots[slot] == key else None


#: A prime below 2**61, so that keys as numbers modulo it are spread and all but surely differ.
_PRIME = 0x1FFFFFFFFFFFFFFF


def _hash(key: bytes) -> int:
    return int.from_bytes(b"\1" + key) * 0x9E3779B97F4A7C15 % _PRIME


def _slot(h: int, move: int, n: int) -> int:
    return (h + move * (h >> 20 | 1)) % _PRIME % n


class Codec:
    """Encodes texts to ids and ids to bytes by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.pairs = {pair(ranks[a], ranks[b]): rank for token, rank in ranks.items() for i in range(1, len(token))
                      if (a := token[:i]) in ranks and (b := token[i:]) in ranks}
        self.table = PerfectHash(list(ranks))
        self.ids = [ranks[token] for token in self.table.slots]
        self.tokens = {i: token for token, i in ranks.items()}
        self.pieces = Memo(self.encode_piece)
        self.known = Memo(self.encode_stretch, 100_000)

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one pre-token."""
        raw = piece.encode()
        slot = self.table.find(raw)
        if slot is not None:
            return [self.ids[slot]]
        symbols = [self.bytes[b] for b in raw]
        merge(symbols, self.pairs)
        return [s for s in symbols if s >= 0]

    def encode_stretch(self, stretch: str) -> list[int]:
        return [i for piece in PRE_TOKEN.findall(stretch) for i in self.pieces[piece]]

    def encode(self, text: str) -> list[int]:
        known = self.known
        return [i for block in stretches(text) for stretch in block for i in known[stretch]]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(self.tokens[i] for i in ids)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file of lines `<base64 of the token> <rank>`."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each whole text: the given columns and `token_ids` (array of int); a null text has none.

    The rank file is read on the driver only.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(read_ranks(ranks_path)))

    @F.udf("array<int>", useArrow=True)
    def ids(text):
        return codec.value.encode(text or "")

    return docs.withColumn("token_ids", ids("text"))


def digest_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode each whole text and return digests of both results.

    Reads `doc_id` and `text`; a null text counts as empty.  Returns per row
    doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes).  Repeated rows give repeated results.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(read_ranks(ranks_path)))

    def both_ways(stretch: str) -> tuple[str, bytes]:
        """The ids of a stretch as text with a comma after each, and the bytes they decode to."""
        ids = codec.value.encode_stretch(stretch)
        return "".join([f"{i}," for i in ids]), codec.value.decode(ids)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memo(both_ways)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n, comma, ids_sha, bytes_sha = 0, "", hashlib.sha256(), hashlib.sha256()
                for block in stretches(text.as_py() or ""):
                    found = [known[stretch] for stretch in block]
                    ids = "".join([f[0] for f in found])
                    n += ids.count(",")
                    ids_sha.update(f"{comma}{ids[:-1]}".encode())
                    bytes_sha.update(b"".join([f[1] for f in found]))
                    comma = ","
                rows.append((n, ids_sha.hexdigest(), bytes_sha.hexdigest()))
            ns, ids_shas, bytes_shas = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ns, pa.int64()), pa.array(ids_shas, pa.string()),
                 pa.array(bytes_shas, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
