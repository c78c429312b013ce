"""Byte-pair merging of pre-tokens: what encoding and counting share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import regex

#: The published split pattern of the byte-level vocabularies.  White space is
#: spelled out because `\\s` of the regex library has four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^S\p{L}\p{N}]+|[S]+(?![^S])|[S]+".replace("S", _SPACE))
#: White space with the text up to the next white space.  Every pre-token ends
#: where such a stretch ends, and none looks back across it.
_STRETCH = re.compile(r"[S]*[^S]+|[S]+".replace("S", _SPACE))
_WORD_END = re.compile(r"[^S](?=[S])".replace("S", _SPACE))

BLOCK_CHARS = 1 << 16


def stretches(text: str) -> Iterator[list[str]]:
    """Split a text into stretches that can be tokenized apart, in blocks, so that a long text never becomes one long list."""
    start = 0
    while start < len(text):
        cut = _WORD_END.search(text, start + BLOCK_CHARS) if len(text) - start > BLOCK_CHARS else None
        end = cut.end() if cut else len(text)
        yield _STRETCH.findall(text, start, end)
        start = end


def merge(symbols: list[int], ranks: dict[int, int]) -> int:
    """Merge adjacent symbols in place, lowest rank first and leftmost among equals.

    `ranks` maps `pair(a, b)` to the symbol that replaces the two, which is also
    the rank.  The symbols form a linked list: a merged symbol stays at its left
    part's place and the right part's place becomes -1.  A heap holds ranks with
    places; a pair that has changed meanwhile has another rank by then and is
    passed over.  Returns the number of merges.
    """
    n = len(symbols)
    find = ranks.get
    # The rank of the pair that begins at each place; -1 for none.
    begun = [find(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])]
    bits = 8 if n < 256 else 40
    heap = [r << bits | i for i, r in enumerate(begun) if r >= 0]
    if not heap:
        return 0
    begun.append(-1)
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    low, merges = (1 << bits) - 1, 0
    while heap:
        top = heappop(heap)
        r, i = top >> bits, top & low
        if begun[i] != r:
            continue
        j = after[i]
        symbols[i], symbols[j], begun[j] = r, -1, -1
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            begun[i] = s = find(r << 32 | symbols[k], -1)
            if s >= 0:
                heappush(heap, s << bits | i)
        else:
            begun[i] = -1
        h = before[i]
        if h >= 0:
            begun[h] = s = find(symbols[h] << 32 | r, -1)
            if s >= 0:
                heappush(heap, s << bits | h)
    return merges


def pair(a: int, b: int) -> int:
    """Two symbols as one number."""
    return a << 32 | b


class Memo(dict):
    """Remembers a function of a string, up to twice `size` results.

    When `size` are full they become the old ones and the former old ones go;
    those still in use come back one by one.
    """

    def __init__(self, compute: Callable, size: int = 400_000):
        super().__init__()
        self.compute = compute
        self.size = size
        self.old: dict = {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
