"""Token ids of whole texts by a published byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in a row that the fast encoder is given; it fails on about twice as much.
LONGEST_SPACE = 500_000


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or the standard one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _entries(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Vocabulary entries as bytes, and the added tokens.

    The file writes bytes without a printable character as U+0100 onwards.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(hidden)}
    return {bytes(byte_of[c] for c in token): number
            for token, number in content["model"]["vocab"].items() if token not in added}, added


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary file's encoding, loaded once per worker process.

    It gives the ids that the file gives in the library it was made for, several
    times faster. An added token's string inside a text is that token.
    """
    ranks, added = _entries(path)
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    """The library that the vocabulary file was made for: slower, but it takes white space of any length."""
    return Tokenizer.from_file(path)


def _has_long_space(text: str) -> bool:
    return len(text) > LONGEST_SPACE and any(
        found.end() - found.start() > LONGEST_SPACE for found in re.finditer(r"\s+", text))


def token_ids(text: str | None, path: str) -> np.ndarray:
    """Ids of one whole text as 32-bit numbers; none for null or an empty text."""
    if not text:
        return np.zeros(0, dtype=np.uint32)
    if _has_long_space(text):
        return np.array(_tokenizer(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    return encoding(path).encode_to_numpy(text, allowed_special="all")
