"""Exact search for the largest inner products.

Vectors are sorted by length into buckets. For a query, the score of its k-th
best vector so far divided by both lengths is the cosine a better vector needs.
A bucket where that exceeds 1 is skipped. Elsewhere a low needed cosine prunes by
length, and a high one by coordinates: a vector that close to the query must lie
close to it in the query's largest coordinates too. What is left is verified.

Buckets and blocks of queries meet in tiles of a few of each, so that a vector
travels once for thousands of queries and every task's memory is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.sinks import write_stage

BUCKET_VECTORS = 4096
QUERY_VECTORS = 1024
#: Buckets, and blocks of queries, that meet in one task.
TILE = 4
#: Above this needed cosine, coordinates prune more than lengths.
COORDINATE_COSINE = 0.3
COORDINATES = 3

_BLOCK = "tile int, top double, ids array<long>, vectors binary, width int"


def _packed(matrix: np.ndarray) -> bytes:
    """Whole numbers in the shortest type that holds them all."""
    return next(small.tobytes() for small in map(matrix.astype, ("<i2", "<i4", "<f8")) if np.array_equal(small, matrix))


def _matrix(row: dict) -> np.ndarray:
    """The vectors of a block."""
    size = len(row["vectors"]) // (len(row["ids"]) * row["width"])
    kind = {2: "<i2", 4: "<i4", 8: "<f8"}[size]
    return np.frombuffer(row["vectors"], dtype=kind).reshape(-1, row["width"]).astype(np.float64)


def _pack(size: int):
    """Rows (vec_id, vector, norm) of a partition as blocks of at most ``size``, in the partition's order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() // TILE
        for batch in batches:
            widths = np.diff(batch.column("vector").offsets.to_numpy())
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                for first in range(0, len(part), size):
                    rows = part.slice(first, size)
                    matrix = rows.column("vector").flatten().to_numpy().reshape(-1, width)
                    yield pa.record_batch(
                        [pa.array([tile], pa.int32()), pa.array([float(np.max(rows.column("norm").to_numpy()))]),
                         pa.array([rows.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                         pa.array([_packed(matrix)], pa.binary()), pa.array([width], pa.int32())],
                        ["tile", "top", "ids", "vectors", "width"])
    return run


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Blocks of vectors in order of length."""
    parts = max(1, -(-vectors.count() // size))
    spread = vectors.repartitionByRange(parts, F.desc("norm"), "vec_id").sortWithinPartitions(F.desc("norm"), "vec_id")
    return write_stage(spread.mapInArrow(_pack(size), _BLOCK), name)[0]


def best_of(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray, k: int,
            least: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors of a bucket that reach ``least``; equal scores by smaller id."""
    norm = float(np.sqrt(query @ query))
    chosen = ids != own
    if least > 0 and norm > 0:
        chosen &= norms * norm * (1 + 1e-9) >= least
        cosine = least / (norm * max(float(norms.max()), 1e-300)) * (1 - 1e-9)
        if cosine > 1:
            return ids[:0], norms[:0].astype(np.int64)
        if cosine > COORDINATE_COSINE:
            unit = query / norm
            for at in np.argsort(-np.abs(unit))[:COORDINATES].tolist():
                middle = unit[at] * cosine
                reach = np.sqrt(max(0.0, (1 - unit[at] ** 2) * (1 - cosine ** 2)))
                value = vectors[:, at] / np.maximum(norms, 1e-300)
                upper = middle + reach if unit[at] < cosine else 1.0
                lower = middle - reach if unit[at] > -cosine else -1.0
                chosen &= (value <= upper + 1e-9) & (value >= lower - 1e-9)
    elif least > 0:
        return ids[:0], norms[:0].astype(np.int64)
    at = np.flatnonzero(chosen)
    if norm * float(norms.max(initial=0)) < 2 ** 52:
        # Picking rows costs more than multiplying them, unless few are left.
        scores = (vectors[at] @ query if 8 * len(at) < len(ids) else (vectors @ query)[at]).astype(np.int64)
    else:
        scores = vectors[at].astype(np.int64) @ query.astype(np.int64)
    best = np.lexsort((ids[at], -scores))[:k]
    best = best[scores[best] >= least]
    return ids[at[best]], scores[best]


def _search(table: pa.Table, k: int) -> pa.Table:
    """The k best of a tile's buckets for each of its queries."""
    rows = table.to_pylist()
    buckets = [(np.array(row["ids"]), matrix, np.sqrt((matrix ** 2).sum(axis=1))) for row, matrix in (
        (row, _matrix(row)) for row in sorted(rows, key=lambda row: -row["top"]) if row["least"] is None)]
    owners, ids, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row in rows:
        if row["least"] is None or not buckets:
            continue
        for own, query, least in zip(row["ids"], _matrix(row), row["least"]):
            best, reached = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for bucket in buckets:
                found, values = best_of(query, own, *bucket, k, least)
                if len(found):
                    best, reached = np.concatenate([best, found]), np.concatenate([reached, values])
                    order = np.lexsort((best, -reached))[:k]
                    best, reached = best[order], reached[order]
                    least = max(least, float(reached[-1])) if len(best) == k else least
            owners.append(np.full(len(best), own))
            ids.append(best)
            scores.append(reached)
    return pa.table({"query_id": np.concatenate(owners), "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})


def _one_per_id(table: DataFrame) -> DataFrame:
    """Of rows with one vec_id, the one with the greatest vector; only such rows are shuffled whole."""
    repeated, _ = write_stage(table.groupBy("vec_id").count().where("count > 1").select("vec_id"), "repeated_ids")
    chosen = table.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.max(F.struct("vector", "norm")).alias("v"))
    return table.join(repeated, "vec_id", "left_anti").unionByName(chosen.select("vec_id", "v.*"))


def _meetings(buckets: DataFrame, asked: DataFrame) -> DataFrame:
    """(tile, other): the tiles of buckets whose longest vector can reach the threshold of a query in the other tile."""
    tops = buckets.groupBy("tile", "width").agg(F.max("top").alias("longest"))
    needs = asked.groupBy(F.col("tile").alias("other"), "width").agg(F.min("need").alias("need"))
    return write_stage(tops.join(needs, "width").where("longest * (1 + 1e-9D) >= need").select("tile", "other", "width"),
                       "tile_pairs")[0]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest inner products with other vectors.

    Both tables have vec_id and embedding. Components become floor(scale * x), and
    scores are exact integers, which must fit 64 bits. Equal scores rank by
    smaller vec_id, from 1. A vec_id stands for one vector: of rows that repeat it, the
    greatest vector counts, compared component by component. A null or empty vector, one with a null, NaN or infinite
    component, and one without vec_id take no part; vectors of different widths
    don't meet. A query with fewer than k other vectors gets them all.
    """
    def whole(table: DataFrame) -> DataFrame:
        good = ("vec_id is not null and size(embedding) > 0 and "
                "forall(embedding, x -> x is not null and abs(double(x)) < double('Infinity'))")
        steps = F.expr(f"transform(embedding, x -> floor({scale} * double(x)))")
        return _one_per_id(table.where(good).select("vec_id", steps.cast("array<double>").alias("vector"))
                           .withColumn("norm", F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))")))
    buckets = _blocks(whole(vectors), BUCKET_VECTORS, "vector_buckets")
    asked = _blocks(whole(queries), QUERY_VECTORS, "query_blocks")
    first = [row.asDict() for row in buckets.groupBy("width").agg(
        F.max_by(F.struct("ids", "vectors", "width"), "top").alias("row")).select("row.*").collect()]
    start = {row["width"]: (np.array(row["ids"]), _matrix(row)) for row in first}

    def thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a score that each query's k best reach, from the bucket of the longest vectors.

        need is the length below which no vector reaches it for any query of the block.
        """
        for batch in batches:
            found, need = [], []
            for row in batch.to_pylist():
                least = np.full(len(row["ids"]), -np.inf)
                if row["width"] in start:
                    ids, matrix = start[row["width"]]
                    norms = np.sqrt((matrix ** 2).sum(axis=1))
                    for at, query in enumerate(_matrix(row)):
                        scores = best_of(query, row["ids"][at], ids, matrix, norms, k, -np.inf)[1]
                        least[at] = scores[-1] if len(scores) == k else -np.inf
                found.append(least.tolist())
                norms = np.sqrt((_matrix(row) ** 2).sum(axis=1))
                need.append(float(np.where(least > 0, least / np.maximum(norms, 1e-300), 0.0).min()))
            yield pa.record_batch([*batch.columns, pa.array(found, pa.list_(pa.float64())), pa.array(need, pa.float64())],
                                  [*batch.schema.names, "least", "need"])
    bounded, _ = write_stage(asked.mapInArrow(thresholds, f"{_BLOCK}, least array<double>, need double"), "query_thresholds")
    pairs = _meetings(buckets, bounded)
    met = buckets.withColumn("least", F.lit(None).cast("array<double>")).join(pairs, ["tile", "width"]).unionByName(
        bounded.drop("need").withColumnRenamed("tile", "other").join(pairs, ["other", "width"]))
    found = met.groupBy("tile", "other", "width").applyInArrow(
        lambda table: _search(table, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
