"""Signatures that two token sets share whenever their Jaccard similarity reaches a threshold.

The guarantee is exact, not probabilistic. Two sets of at least ``percent`` per
cent similarity, the smaller with ``a`` tokens, differ in at most
``a * (100 - percent) / percent`` tokens. Cut the range of token hashes into
``spare`` more parts than that: then at least ``spare`` parts hold the same
tokens in both sets, and the hash of a part's content is a signature. Empty parts
say nothing, so they are skipped; a set with ``spare`` or more empty parts, and every small set, also emits combinations of its lowest hashes (two
similar sets share at least k of a slightly longer prefix of sorted hashes).
A part mixes tokens from all over a text, so a passage that many texts share
does not make them meet, which a single frequent token would.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np

from riskframe.llm.shingles import TokenSets, mix

SMALL = 40
#: Below this similarity, sets of three tokens could match others by two.
LEAST_PERCENT = 75


class Scheme(NamedTuple):
    """Parts for pairs whose smaller set has from low to high tokens."""

    low: int
    high: int
    parts: int
    spare: int


@lru_cache(maxsize=None)
def scheme(number: int, percent: int) -> Scheme:
    """Number 0 starts above SMALL tokens; each scheme's range of sizes is 1 / threshold^2 wide."""
    low = SMALL + 1 if number == 0 else scheme(number - 1, percent).high + 1
    high = max(low, math.ceil(low * (100 / percent) ** 2) - 1)
    differences = high * (100 - percent) // percent
    spare = 1
    while True:
        parts = differences + spare
        empty = parts * math.exp(-low / parts)
        if spare > empty + 5 * math.sqrt(empty) or spare > differences + 20:
            return Scheme(low, high, parts, spare)
        spare += 1


def _part_signatures(sets: TokenSets, chosen: np.ndarray, number: int, percent: int):
    """(text, signature, needed) of the parts of the chosen texts, and the texts with too many empty parts."""
    plan = scheme(number, percent)
    sizes = np.diff(sets.offsets)[chosen]
    owner = np.repeat(np.arange(len(chosen)), sizes)
    at = np.arange(len(owner)) + np.repeat(sets.offsets[chosen] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    tokens = sets.tokens[at]
    part = ((tokens >> np.uint64(32)) * np.uint64(plan.parts)) >> np.uint64(32)
    cell = owner * plan.parts + part.astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    content = np.add.reduceat(mix(tokens), starts)
    cell = cell[starts]
    salt = ((cell % plan.parts) * 4096 + number + 1).astype(np.uint64)
    text = cell // plan.parts
    needed = plan.spare - plan.parts + np.bincount(text, minlength=len(chosen))
    return chosen[text], mix(content + mix(salt)), np.maximum(needed, 1)[text], chosen[needed < 1]


def _prefix_signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of all combinations of k tokens of the prefix that similar sets share k tokens of."""
    size = len(tokens)
    found = []
    for k, emitted in ((3, size * percent <= 200 * SMALL), (2, size > 2 * SMALL)):
        if emitted:
            rows = np.array(list(combinations(range(size + k - -(-size * percent // 100)), k)))
            out = np.full(len(rows), k, dtype=np.uint64)
            for column in range(k):
                out = out * np.uint64(0xD6E8FEB86659FD93) + tokens[rows[:, column]]
            found.append(mix(out))
    return np.concatenate(found)


def signatures(sets: TokenSets, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parallel arrays (text, signature, needed); sets that only an equal set can match have none.

    A similar set shares at least ``needed`` of the text's signatures that have this
    value of needed, so a text that shares fewer with all others is in no pair.
    """
    sizes = np.diff(sets.offsets)
    texts, found, needs, sparse = [], [], [], []
    number = 0
    while len(sizes) and scheme(number, percent).low <= sizes.max():
        plan = scheme(number, percent)
        smallest = -(-sizes * percent // 100)
        chosen = np.flatnonzero((sizes >= plan.low) & (smallest <= plan.high))
        if len(chosen):
            text, signature, needed, few = _part_signatures(sets, chosen, number, percent)
            texts.append(text)
            found.append(signature)
            needs.append(needed)
            sparse.append(few)
        number += 1
    small = np.flatnonzero((sizes * percent <= SMALL * 100) & (-(-sizes * percent // 100) >= 3))
    for text in np.unique(np.concatenate([small, *sparse])).tolist():
        signature = _prefix_signatures(sets.tokens[sets.offsets[text]:sets.offsets[text + 1]], percent)
        texts.append(np.full(len(signature), text))
        found.append(signature)
        needs.append(np.ones(len(signature), dtype=np.int64))
    if not texts:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return np.concatenate(texts), np.concatenate(found), np.concatenate(needs)
