"""Word shingles of whole texts as sorted sets of 64-bit hashes.

Everything works on the UTF-8 bytes that Arrow already holds, many texts at a
time, so no Python code runs per word. Words are split at bytes below 128, which
cannot occur inside a multi-byte character. The hash of a word is a polynomial
over its bytes; two different words collide with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class TokenSets(NamedTuple):
    """Sorted distinct tokens of several texts: text i owns tokens[offsets[i]:offsets[i + 1]]."""

    tokens: np.ndarray
    offsets: np.ndarray


def separators(characters: bytes) -> np.ndarray:
    """Lookup table of the bytes that end a word."""
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


WHITE_SPACE = separators(b"\x09\x0a\x0b\x0c\x0d\x20")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


_POWERS = _powers(CHUNK_BYTES + 1)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes and offsets, some whole texts of about limit bytes at a time; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes data[start:end] of every span."""
    up, down = _POWERS if len(data) <= CHUNK_BYTES else _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words(NamedTuple):
    """Words of several texts: word w is lower[starts[w]:ends[w]]; text i owns words[first[i]:first[i + 1]]."""

    lower: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray) -> Words:
    """Where the words of every text are, in its bytes with A-Z in lower case."""
    lower = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~ends_word[lower]
    starts_text = np.zeros(len(data) + 1, dtype=bool)
    starts_text[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | starts_text))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | starts_text))
    return Words(lower, starts, ends, np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with A-Z in lower case, and the number of words before each text."""
    words = find_words(data, offsets, ends_word)
    return span_hashes(words.lower, words.starts, words.ends), words.first


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int, ends_word: np.ndarray = WHITE_SPACE) -> TokenSets:
    """Distinct shingles of size words per text; a shorter text's words form one shingle, no words none."""
    words, first = word_hashes(data, offsets, ends_word)
    n_words = np.diff(first)
    n_tokens = np.where(n_words == 0, 0, np.maximum(n_words - size + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(n_tokens)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], n_tokens)
    left = np.repeat(first[1:], n_tokens) - at
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    tokens = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        word = padded[at + k]
        if k:
            word = np.where(left > k, word, np.uint64(k))
        tokens = tokens * np.uint64(0xD6E8FEB86659FD93) + word
    tokens = mix(tokens)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        tokens[a:b].sort()
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = tokens[1:] != tokens[:-1]
    new[bounds[:-1][n_tokens > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return TokenSets(tokens[new], kept[bounds])
