"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Under each of ``MINIMA`` hash functions two sets have the same smallest shingle with
a chance that equals their Jaccard similarity.

1. The minima are cut into bands. Sets that agree in a whole band are candidates; a
   pair of 80% similarity agrees in none with a chance below 2 in a million, one of
   85% with a chance below 1 in 100 million.
2. Only the low ``BITS`` bits of each minimum are kept, packed into a few numbers.
   Different minima agree in them by accident at a known rate, so counting equal
   bits estimates the similarity. What falls far short of the threshold is dropped.
3. The sets of a band form a family under the set that meets most others. All are
   held against this head on their full shingle sets, and sets linked to it need no
   further comparison with each other. The few others are held against the whole
   family, first by bits, then in full.

A family of any size is dealt out over tiles of some hundred sets, and pairs are
only listed where they link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import name_classes
from riskframe.llm.ngram_join import set_ids, tokens_of
from riskframe.llm.shingles import TokenSets, mix, shingle_sets, text_chunks
from riskframe.llm.tables import document_number
from riskframe.sources.sinks import write_stage

BAND_ROWS = 5
BANDS = 32
MINIMA = BAND_ROWS * BANDS
BITS = 2
PACKED = [f"bits_{k}" for k in range(MINIMA * BITS // 64)]
#: Every other bit of a 64-bit number.
ODD_BITS = 0x5555555555555555
TILE_SETS = 256
TILE_TOKENS = 1 << 22

_FACTORS, _SHIFTS = np.random.default_rng(31).integers(0, 1 << 32, (2, MINIMA), dtype=np.uint32) | np.uint32(1)
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def minima(sets: TokenSets) -> np.ndarray:
    """The smallest hash of every set under each hash function; no set may be empty."""
    tokens = (sets.tokens >> np.uint64(32)).astype(np.uint32)
    out = np.empty((MINIMA, len(sets.offsets) - 1), dtype=np.uint32)
    for row, factor, shift in zip(out, _FACTORS, _SHIFTS):
        np.minimum.reduceat(tokens * factor + shift, sets.offsets[:-1], out=row)
    return out


def band_keys(least: np.ndarray) -> np.ndarray:
    """One number per band and set, equal where all minima of the band are."""
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], least.shape[1], axis=1)
    for k in range(BAND_ROWS):
        keys = mix(keys * _FOLD + least[k::BAND_ROWS])
    return keys


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima, in a few 64-bit numbers per set."""
    low = (least & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(PACKED), -1, least.shape[1])
    places = np.arange(0, 64, BITS, dtype=np.uint64)[None, :, None]
    return np.bitwise_or.reduce(low << places, axis=1)


def least_agreement(percent: int) -> int:
    """Minima whose low bits agree in practically all pairs of this similarity.

    Minima that differ agree by accident once in 2^BITS times; six standard
    deviations below the expected number leave out one pair in a thousand million.
    """
    chance = 0.5 ** BITS
    agree = chance + (1 - chance) * percent / 100
    return math.floor(MINIMA * agree - 6 * math.sqrt(MINIMA * agree * (1 - agree)))


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands, bits_0, ...) of every document; null for one without words."""
    names = ["doc_id", "n_shingles", "set_id", "bands", *PACKED]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for data, offsets in text_chunks(batch.column("text")):
                sets = shingle_sets(data, offsets, words)
                sizes = np.diff(sets.offsets)
                some = sizes > 0
                bands = np.zeros((len(sizes), BANDS), dtype=np.int64)
                bits = np.zeros((len(PACKED), len(sizes)), dtype=np.int64)
                if some.any():
                    least = minima(TokenSets(sets.tokens, np.append(sets.offsets[:-1][some], sets.offsets[-1])))
                    bands[some] = band_keys(least).T.view(np.int64)
                    bits[:, some] = packed_bits(least).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()),
                                                 pa.array(bands.ravel()), mask=pa.array(~some))
                yield pa.record_batch([batch.column("doc_id")[first:first + len(sizes)], pa.array(sizes),
                                       pa.array(set_ids(sets), mask=~some), lists, *map(pa.array, bits)], names)
                first += len(sizes)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long, bands array<long>, "
                                                    + ", ".join(f"{name} long" for name in PACKED))


def _families(sketches: DataFrame) -> DataFrame:
    """(family, set_id) of sets that share a band; the family is named by its head, which is one of its sets."""
    rows = sketches.select(F.explode("bands").alias("band"), "set_id")
    met = rows.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    shared, _ = write_stage(rows.join(met, "band").select("band", "set_id").distinct(), "shared_bands")
    sizes = shared.groupBy("band").agg(F.count("*").alias("sets"))
    weights = shared.join(sizes, "band").groupBy("set_id").agg(F.sum("sets").alias("weight"))
    heads = shared.join(weights, "set_id").groupBy("band").agg(F.max(F.struct("weight", "set_id")).alias("head"))
    return shared.join(heads, "band").select(F.col("head.set_id").alias("family"), "set_id").where(
        "family <> set_id").distinct()


def _near_head(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (family, set_id, n_shingles) whose bits agree with the head's as often as the similarity demands."""
    heads = sets.select(F.col("set_id").alias("family"), F.col("n_shingles").alias("head_size"),
                        *(F.col(name).alias(f"head_{name}") for name in PACKED))
    equal = " + ".join(f"bit_count(~({name} ^ head_{name}) & shiftrightunsigned(~({name} ^ head_{name}), 1) & {ODD_BITS}L)"
                       for name in PACKED)
    return families.join(sets, "set_id").join(heads, "family").where(
        f"{equal} >= {least_agreement(percent)} and 100 * least(n_shingles, head_size) >= "
        f"{percent} * greatest(n_shingles, head_size)").select("family", "set_id", "n_shingles")


def _parts() -> F.Column:
    """Tiles that a group of sets with n_shingles needs."""
    return F.ceil(F.greatest(F.count("*") / TILE_SETS, F.sum("n_shingles") / TILE_TOKENS)).cast("int")


def _head_tiles(near: DataFrame) -> DataFrame:
    """(family, i, j, left, set_id): the head on the left of every tile of its sets."""
    parts = near.groupBy("family").agg(_parts().alias("parts"))
    heads = parts.select("family", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i"), F.lit(0).alias("j"),
                         F.lit(True).alias("left"), F.col("family").alias("set_id"))
    return heads.unionAll(near.join(parts, "family").select(
        "family", F.pmod(F.hash("set_id"), "parts"), F.lit(0), F.lit(False), "set_id"))


def _other_tiles(families: DataFrame, linked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(family, i, j, left, set_id): sets not linked to the head on the left, similar ones of the family on the right."""
    linked = linked.select(F.col("a").alias("family"), F.col("b").alias("set_id"), F.lit(True).alias("linked"))
    held = families.join(linked, ["family", "set_id"], "left").join(sets, "set_id")
    parts = held.groupBy("family").agg(
        _parts().alias("columns"), F.ceil(F.count_if(F.isnull("linked")) / TILE_SETS).cast("int").alias("rows"),
        F.count("*").alias("sets")).where("sets > 1 and rows > 0").drop("sets")
    held = held.join(parts, "family")

    def side(left: bool, own: str, other: str) -> DataFrame:
        places = {own: F.pmod(F.hash("set_id"), own), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
        return (held.where("linked is null") if left else held).select(
            "family", places["rows"].alias("i"), places["columns"].alias("j"), F.lit(left).alias("left"),
            "set_id", "n_shingles", *PACKED)
    least = least_agreement(percent)

    def run(table: pa.Table) -> pa.Table:
        left = table.column("left").to_numpy()
        bits = np.stack([table.column(name).to_numpy().view(np.uint64) for name in PACKED], axis=1)
        sizes, ids = table.column("n_shingles").to_numpy(), table.column("set_id").to_numpy()
        rows, columns = np.flatnonzero(left), np.flatnonzero(~left)
        same = ~(bits[rows][:, None] ^ bits[columns][None])
        agree = np.bitwise_count(same & (same >> np.uint64(1)) & np.uint64(ODD_BITS)).sum(axis=2, dtype=np.int64)
        a, b = sizes[rows][:, None], sizes[columns][None]
        near = (agree >= least) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
        near &= ids[rows][:, None] != ids[columns][None]
        kept = np.sort(np.concatenate([rows[near.any(axis=1)], columns[near.any(axis=0)]]))
        return table.select(["family", "i", "j", "left", "set_id"]).take(pa.array(kept))
    return side(True, "rows", "columns").unionAll(side(False, "columns", "rows")).groupBy("family", "i", "j").applyInArrow(
        run, "family long, i int, j int, left boolean, set_id long")


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Index pairs (left, right) of sets of distinct tokens whose Jaccard similarity reaches percent."""
    union, column = np.unique(np.concatenate(left + right), return_inverse=True)
    sizes = np.array([len(tokens) for tokens in left + right])
    columns = np.split(column, np.cumsum(sizes)[:-1])
    starts = np.cumsum(sizes[len(left):]) - sizes[len(left):]
    others = np.concatenate(columns[len(left):])
    held, out = np.zeros(len(union), dtype=np.int32), []
    for row, own in enumerate(columns[:len(left)]):
        held[own] = 1
        common = np.add.reduceat(held[others], starts)
        held[own] = 0
        found = np.flatnonzero(100 * common >= percent * (len(own) + sizes[len(left):] - common))
        out.append(np.stack([np.full(len(found), row), found], axis=1))
    return np.concatenate(out)


def _links(tiles: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): the sets on the left and right of a tile that are similar enough on their full shingle sets."""
    tiles, _ = write_stage(tiles, "tiles")
    wanted = sets.join(tiles.select("set_id").distinct(), "set_id", "left_semi").select("doc_id")
    tokens = tokens_of(docs, wanted, words).groupBy("set_id").agg(F.first("tokens").alias("tokens"))

    def run(table: pa.Table) -> pa.Table:
        left, ids = table.column("left").to_numpy(), table.column("set_id").to_numpy()
        tokens = [np.frombuffer(value.as_buffer(), dtype=np.uint64) for value in table.column("tokens")]
        rows, columns = np.flatnonzero(left), np.flatnonzero(~left)
        pairs = np.zeros((0, 2), dtype=np.int64)
        if len(rows) and len(columns):
            pairs = linked_pairs([tokens[k] for k in rows], [tokens[k] for k in columns], percent)
        a, b = ids[rows[pairs[:, 0]]], ids[columns[pairs[:, 1]]]
        return pa.table({"a": pa.array(a[a != b], pa.int64()), "b": pa.array(b[a != b], pa.int64())})
    return write_stage(tiles.join(tokens, "set_id").groupBy("family", "i", "j").applyInArrow(run, "a long, b long"),
                       "similar_sets")[0]


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of near-duplicate documents, and which document of each class to keep.

    Returns (doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id,
    text; more columns are ignored). Documents link when their sets of shingles of
    ``words`` words have a Jaccard similarity of at least ``percent`` per cent.
    Words are split at ASCII white space, with A-Z in lower case; a text with fewer
    words is one shingle. component_id is the smallest doc_id reachable by links, and
    the document that has it is kept.

    A null or empty text, or one of white space alone, has no shingles and is kept as
    a class of its own. A row without doc_id is returned under the number that
    ``tables.document_number`` gives it; rows that repeat a doc_id are linked each by
    their own text. The similarity must be from 75 to 100 per cent: below that, bands
    would miss pairs.
    """
    if not 75 <= percent <= 100:
        raise ValueError(f"similarity of {percent} per cent; it must be from 75 to 100")
    docs = docs.select(document_number().alias("doc_id"), "text")
    sketches, _ = write_stage(_sketches(docs, words), "sketches")
    sets, _ = write_stage(sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"),
        *(F.min(name).alias(name) for name in PACKED)), "distinct_sets")
    families, _ = write_stage(_families(sketches), "families")
    to_heads = _links(_head_tiles(_near_head(families, sets, percent)), docs, sets, words, percent)
    to_others = _links(_other_tiles(families, to_heads, sets, percent), docs, sets, words, percent)
    named = name_classes(sketches.select("doc_id", "n_shingles", "set_id"), to_heads.unionAll(to_others))
    return named.withColumn("kept", F.col("doc_id") == F.col("component_id"))
