"""Packing of token pieces into as few training sequences as possible.

Pieces are dealt at random into groups of bounded size. Each group starts from a
best-fit packing and then improves it by local search: documents of the emptiest
sequence move into gaps of others or are exchanged, one for one or two for one,
for shorter documents there. Every step raises the sum of squared fills, until
the sequence is empty. What the groups leave in underfull sequences is
packed again, together.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tokens import token_ids, vocabulary_path
from riskframe.sources.sinks import write_stage

SEPARATOR = np.zeros(1, dtype=np.uint32)
GROUP_PIECES = 20_000
#: Numbers kept free for the sequences of one group.
GROUP_RANGE = 1 << 32
ROUNDS = 2
#: Sequences in a row that the local search may fail to empty before it ends.
PATIENCE = 12


def document_pieces(docs: DataFrame, capacity: int, path: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's ids and the separator id 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.concatenate([token_ids(text, path), SEPARATOR]).astype("<u4")
                end = (len(ids) - 1) % capacity + 1
                start = piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start, end, piece = end, end + capacity, piece + 1
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, KINDS)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


KINDS = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each piece: longest first, each into the fullest bin that still holds it."""
    bins = np.zeros(len(lengths), dtype=np.int64)
    by_gap: dict[int, list[int]] = defaultdict(list)
    gaps, made = 0, 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, chosen, made = capacity, made, made + 1
        bins[piece] = chosen
        by_gap[gap - length].append(chosen)
        gaps |= 1 << (gap - length)
    return bins


def _exchange(held: list[int], lengths: np.ndarray, bins: np.ndarray, gap: np.ndarray, source: int) -> bool:
    """One move or exchange out of source that fills another bin most; False if none helps.

    ``held`` are the pieces in source. A partner piece of length b in a bin with gap
    g can be replaced by one or two pieces of together a if b < a <= b + g.
    """
    others = np.flatnonzero((bins != source) & (gap[bins] > 0))
    room = gap.copy()
    room[source] = -1
    short = lengths[others]
    limit = short + gap[bins[others]]
    outgoing = [(piece,) for piece in held] + [(a, b) for k, a in enumerate(held[:8]) for b in held[k + 1:8]]
    best, move = 0, None
    for pieces in outgoing:
        size = int(lengths[list(pieces)].sum())
        fits = np.flatnonzero(room >= size)
        if len(fits):
            best, move = size, (pieces, None, int(fits[np.argmin(room[fits])]))
            break
        fits = np.flatnonzero((short < size) & (size <= limit))
        if len(fits):
            partner = fits[np.argmin(short[fits])]
            if size - short[partner] > best:
                best, move = int(size - short[partner]), (pieces, int(others[partner]), int(bins[others[partner]]))
    if move is None:
        return False
    pieces, partner, target = move
    if partner is not None:
        bins[partner] = source
        held.append(partner)
    for piece in pieces:
        bins[piece] = target
        held.remove(piece)
    gap[target] -= best
    gap[source] += best
    return True


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search from a valid packing; the result never uses more bins."""
    bins = bins.copy()
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    gap = np.where(fill > 0, capacity - fill, 0)
    failed: set[int] = set()
    while len(failed) < PATIENCE:
        source = next((b for b in np.argsort(-gap, kind="stable").tolist() if b not in failed), None)
        if source is None or gap[source] <= 0 or gap.sum() - gap[source] < capacity - gap[source]:
            break
        held = np.flatnonzero(bins == source).tolist()
        while held and _exchange(held, lengths, bins, gap, source):
            pass
        if held:
            failed.add(source)
        else:
            gap[source] = 0
    return bins


def _pack(pieces: DataFrame, capacity: int, first: int) -> DataFrame:
    """Add sequence_id, offset and the sequence's fill; first numbers the groups."""
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("number", F.lit(first)), F.lit(groups)))

    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins = improve(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        total = np.cumsum(lengths[order]) - lengths[order]
        start = np.searchsorted(bins[order], bins[order])
        offset = np.empty_like(lengths)
        offset[order] = total - total[start]
        number = (first + table.column("part").to_numpy().astype(np.int64)) * GROUP_RANGE + bins
        return (table.append_column("sequence_id", pa.array(number * 2)).append_column("offset", pa.array(offset))
                .append_column("fill", pa.array(np.bincount(bins, weights=lengths).astype(np.int64)[bins])))
    schema = f"{', '.join(f'{n} {t}' for n, t in dealt.dtypes)}, sequence_id long, offset long, fill long"
    packed, _ = write_stage(dealt.groupBy("part").applyInArrow(run, schema).drop("part"), "packed_pieces")
    return packed


def pack_documents(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``capacity`` ids.

    A document is its token ids and the id 0; null and empty texts are the id 0
    alone. A longer document is cut into full pieces behind a first piece that may
    be shorter. Returns per piece doc_id, piece, start (ids of the document before
    it), length, ids_crc32 (of its little-endian 32-bit ids), sequence_id and
    offset (its place there, without gaps). An empty table gives no rows.
    """
    # Pieces are dealt by a number of their own, as a doc_id can be missing or repeated.
    pieces, _ = write_stage(document_pieces(docs, capacity, vocabulary_path(vocabulary)).withColumn(
        "number", F.monotonically_increasing_id()), "token_pieces")
    full = pieces.where(F.col("length") == capacity).withColumns(
        {"sequence_id": F.monotonically_increasing_id() * 2 + 1, "offset": F.lit(0).cast("long")})
    left, done, first = pieces.where(F.col("length") < capacity), [full], 0
    for turn in range(ROUNDS):
        packed = _pack(left, capacity, first)
        first += max(1, -(-left.count() // GROUP_PIECES))
        last = turn == ROUNDS - 1
        done.append((packed if last else packed.where(F.col("fill") == capacity)).drop("fill"))
        left = packed.where(F.col("fill") < capacity).select(pieces.columns)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("number")
