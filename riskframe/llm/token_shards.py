"""Training-order token shards: shuffled once, then read front to back.

Texts become one stream of token ids per input partition, cut into sequences of
equal length. A keyed Feistel permutation gives every sequence its slot in the
training order, range partitions of the slots become shard files, and a shard
holds records of one fixed size. A training run can stop after any record and go
on at ``record * stride`` without reading what came before.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.files import open_input, open_output, spread_files
from riskframe.llm.shingles import mix
from riskframe.llm.tokens import token_ids, vocabulary_path
from riskframe.sources.sinks import write_stage

#: Numbers kept free for the sequences of one input partition.
PARTITION_RANGE = 1 << 36
ROUNDS = 4
SEPARATOR = 0


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed one-to-one mapping of 0 .. size - 1 onto itself.

    A balanced Feistel network permutes the next power of four; a result beyond
    ``size`` goes through it again until it falls inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> np.uint64(half), out[outside] & mask
        for turn in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + salt) & mask)
        out[outside] = (left << np.uint64(half)) | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def record_type(length: int) -> np.dtype:
    """One record: the sequence's number, the document its first id is from, its ids, and how many count."""
    return np.dtype([("sequence", "<i8"), ("doc_id", "<i8"), ("length", "<i4"), ("ids", "<u2", (length,))])


def _sequences(docs: DataFrame, length: int, key: int, path: str) -> DataFrame:
    """(slot, record): the records of all sequences, compressed for the way to their shard."""
    parts = docs.rdd.getNumPartitions()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() * PARTITION_RANGE
        pack = zstandard.ZstdCompressor(level=1).compress
        ids, owners = np.zeros(0, np.uint16), np.zeros(0, np.int64)

        def records(count: int) -> pa.RecordBatch:
            nonlocal number, ids, owners
            out = np.zeros(count, dtype=record_type(length))
            out["sequence"] = number + np.arange(count)
            out["doc_id"] = owners[:count * length:length]
            out["length"] = np.minimum(length, len(ids) - length * np.arange(count))
            taken = ids[:count * length]
            out["ids"] = np.pad(taken, (0, count * length - len(taken))).reshape(count, length)
            ids, owners = ids[count * length:], owners[count * length:]
            number += count
            slots = permute(out["sequence"], parts * PARTITION_RANGE, key)
            return pa.record_batch([pa.array(slots), pa.array([pack(row.tobytes()) for row in out], pa.binary())],
                                   ["slot", "record"])

        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = [token_ids(text, path) for text in part.column("text").to_pylist()]
                sizes = np.array([len(text) + 1 for text in texts])
                joined = np.full(sizes.sum(), SEPARATOR, dtype=np.uint16)
                inside = np.ones(len(joined), dtype=bool)
                inside[np.cumsum(sizes) - 1] = False
                joined[inside] = np.concatenate(texts)
                ids = np.concatenate([ids, joined])
                owners = np.concatenate([owners, np.repeat(part.column("doc_id").fill_null(-1).to_numpy(), sizes)])
                if len(ids) >= length:
                    yield records(len(ids) // length)
        if len(ids):
            yield records(1)
    return docs.mapInArrow(run, "slot long, record binary")


def write_token_shards(docs: DataFrame, folder: str, shards: int, length: int = 2048, key: int = 17,
                       vocabulary: str | None = None) -> DataFrame:
    """Write ``docs`` (doc_id, text) as shard files under ``folder``; return their manifest.

    Every text is followed by the separator id 0; a null or empty text is the
    separator alone, and a null doc_id is written as -1. Only the last sequence of an input partition is shorter than
    ``length`` and padded with 0. The manifest has, in training order, shard,
    path, records, length and the position of the shard's first record. An empty
    table gives an empty manifest. The vocabulary must have at most 65,536 ids.
    """
    docs = docs.select("doc_id", "text")
    size = max(1, docs.rdd.getNumPartitions()) * PARTITION_RANGE
    width = -(-size // shards)
    rows = _sequences(docs, length, key, vocabulary_path(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        path, file, count, shard = f"{folder}/{uuid.uuid4().hex}.tokens", None, 0, 0
        for batch in batches:
            for slot, record in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = file or open_output(path)
                file.write(unpack(record))
                count, shard = count + 1, slot // width
        if file:
            file.close()
            yield pa.record_batch([[shard], [path], [count], [length]], ["shard", "path", "records", "length"])
    placed = rows.repartitionById(shards, F.expr(f"int(slot div {width})")).sortWithinPartitions("slot")
    manifest, _ = write_stage(placed.mapInArrow(run, "shard long, path string, records long, length long"),
                              "token_manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("position", F.coalesce(F.sum("records").over(before), F.lit(0)))


def _read_records(manifest: DataFrame, schema: str, columns) -> DataFrame:
    """Read every shard front to back; columns makes a batch from (first position, records)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                kind, position = record_type(row["length"]), row["position"]
                with open_input(row["path"]) as file:
                    while data := file.read(kind.itemsize * 256):
                        records = np.frombuffer(data, dtype=kind)
                        named = {"position": pa.array(position + np.arange(len(records))),
                                 "sequence": pa.array(records["sequence"]), "doc_id": pa.array(records["doc_id"])}
                        yield pa.RecordBatch.from_pydict(named | columns(records))
                        position += len(records)
    return spread_files(manifest.select("path", "length", "position")).mapInArrow(
        run, f"position long, sequence long, doc_id long, {schema}")


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """(position, sequence, doc_id, ids) of every record: its place in the training order, its number
    in the order of the input, the document that its first id is from, and its ids without padding."""
    return _read_records(manifest, "ids array<int>", lambda records: {"ids": pa.array(
        [record["ids"][:record["length"]].astype("<i4") for record in records], pa.list_(pa.int32()))})


def describe_token_shards(manifest: DataFrame) -> DataFrame:
    """As ``read_token_shards``, with n_ids and ids_crc32 (of little-endian 32-bit ids) in place of ids."""
    return _read_records(manifest, "n_ids long, ids_crc32 long", lambda records: {
        "n_ids": pa.array(records["length"].astype(np.int64)), "ids_crc32": pa.array(
            [zlib.crc32(record["ids"][:record["length"]].astype("<u4")) for record in records], pa.int64())})
