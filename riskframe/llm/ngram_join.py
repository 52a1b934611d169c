"""Exact similarity join of documents on word shingles, reported as classes of linked documents.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join works on distinct sets, so exact copies cost one row each:

1. Every set emits signatures of which any sufficiently similar set shares a known
   number (``set_signatures``); sets that share fewer are finished.
2. Sets that meet form families: each shared signature belongs to the family of
   the set with the most shared signatures among those that carry it.
3. A family is stored as groups of some hundred sets. A set is held against a
   group's token union first: the overlap with the union bounds the overlap with
   every member, and only groups whose bound reaches the threshold are opened.
4. The links found make a graph whose components are the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.bitmaps import bitmap_of, may_hold
from riskframe.llm.components import name_classes
from riskframe.llm.set_signatures import LEAST_PERCENT, signatures
from riskframe.llm.shingles import TokenSets, mix, shingle_sets, text_chunks
from riskframe.llm.tables import document_number
from riskframe.sources.sinks import write_stage

GROUP_SETS = 256
FILTER_BITS = 67_108_859
COLUMNS_AT_ONCE = 2048


def set_ids(sets: TokenSets) -> np.ndarray:
    """A 64-bit id of each set's content; equal sets have equal ids."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets.tokens), dtype=np.uint64)])
    sizes = np.diff(sets.offsets).astype(np.uint64)
    return mix(sums[sets.offsets[1:]] - sums[sets.offsets[:-1]] + mix(sizes)).view(np.int64)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[slice, TokenSets]]:
    first = 0
    for data, offsets in text_chunks(batch.column("text")):
        last = first + len(offsets) - 1
        yield slice(first, last), shingle_sets(data, offsets, words)
        first = last


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id) of every document; set_id is null for a document without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in _sets(batch, words):
                sizes = np.diff(sets.offsets)
                yield pa.record_batch([batch.column("doc_id")[rows], pa.array(sizes),
                                       pa.array(set_ids(sets), mask=sizes == 0)], ["doc_id", "n_shingles", "set_id"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def _signature_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(signature, set_id, needed); a task emits the rows of equal sets once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, sets in _sets(batch, words):
                ids = set_ids(sets)
                new = np.zeros(len(ids), dtype=bool)
                for row, value in enumerate(ids.tolist()):
                    if value not in seen:
                        seen.add(value)
                        new[row] = True
                owner, found, needed = signatures(sets, percent)
                kept = new[owner]
                yield pa.record_batch([pa.array(found[kept].view(np.int64)), pa.array(ids[owner[kept]]),
                                       pa.array(needed[kept], pa.int32())], ["signature", "set_id", "needed"])
    return docs.select("text").mapInArrow(run, "signature long, set_id long, needed int")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature and set, those whose signature has another set; repeats are dropped."""
    waiting, waiting_met = None, False
    for batch in batches:
        if not len(batch):
            continue
        columns = [column.to_numpy() for column in batch.columns]
        if waiting is not None:
            columns = [np.concatenate(pair) for pair in zip(waiting, columns)]
        signature, owner = columns[:2]
        new = np.append(True, (signature[1:] != signature[:-1]) | (owner[1:] != owner[:-1]))
        columns = [column[new] for column in columns]
        same = columns[0][1:] == columns[0][:-1]
        met = np.append(waiting_met, same) | np.append(same, False)
        waiting, waiting_met = [column[-1:] for column in columns], bool(met[-1])
        yield pa.record_batch([pa.array(column[:-1][met[:-1]]) for column in columns], SHARED)
    if waiting_met:
        yield pa.record_batch([pa.array(column) for column in waiting], SHARED)


SHARED = ["signature", "set_id", "needed"]


def _families(shared: DataFrame) -> DataFrame:
    """(family, set_id, groups): sets that share a signature are in one family at least."""
    popular = shared.groupBy("set_id", "needed").agg(F.count("*").alias("met")).where("met >= needed")
    ranked, _ = write_stage(shared.join(popular, ["set_id", "needed"]).select("signature", "set_id", "met"),
                            "ranked_signatures")
    heads = ranked.groupBy("signature").agg(F.max(F.struct("met", "set_id")).alias("head"))
    pairs = (ranked.join(heads, "signature").select(F.col("head.set_id").alias("family"), "set_id").distinct())
    sizes = pairs.groupBy("family").agg(F.count("*").alias("sets")).where("sets > 1").select(
        "family", F.ceil(F.col("sets") / GROUP_SETS).cast("int").alias("groups"))
    return pairs.join(sizes, "family")


def tokens_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(doc_id, set_id, tokens) of the documents in wanted (doc_id), and of few others.

    A bitmap of fixed size, sent to all tasks, keeps most other texts from being
    read into shingles; a join with wanted removes those that it lets through.
    """
    bits = bitmap_of(wanted, F.col("doc_id"), FILTER_BITS)
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(known.value, FILTER_BITS, batch.column("doc_id").to_numpy())))
            for rows, sets in _sets(batch, words):
                yield pa.record_batch([batch.column("doc_id")[rows], pa.array(set_ids(sets)),
                                       pa.LargeBinaryArray.from_buffers(
                                           pa.large_binary(), len(sets.offsets) - 1,
                                           [None, pa.py_buffer((sets.offsets * 8).astype(np.int64).tobytes()),
                                            pa.py_buffer(sets.tokens.tobytes())]).cast(pa.binary())],
                                      ["doc_id", "set_id", "tokens"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, set_id long, tokens binary")


def overlaps(queries: TokenSets, group: TokenSets, percent: int, same: bool) -> np.ndarray:
    """Index pairs (query, member) whose similarity reaches percent.

    The group's token union comes first: a query whose overlap with it is too
    small for any member is dropped, and only the rest are held against members.
    With ``same`` both sides are one group, and tokens that only one member has
    don't count.
    """
    union, column, owners = np.unique(group.tokens, return_inverse=True, return_counts=True)
    size, members = np.diff(queries.offsets), np.diff(group.offsets)
    owner = np.repeat(np.arange(len(size)), size)
    at = np.minimum(np.searchsorted(union, queries.tokens), len(union) - 1)
    known = (union[at] == queries.tokens) & ((owners[at] > 1) | (not same))
    partner = np.maximum(members.min(), -(-size * percent // 100))
    least = -(-(size + partner) * percent // (100 + percent))
    opened = np.bincount(owner[known], minlength=len(size)) >= least
    if not opened.any():
        return np.zeros((0, 2), dtype=np.int64)
    known &= opened[owner]
    chosen = np.flatnonzero(opened)
    row = np.cumsum(opened) - 1
    used = np.zeros(len(union), dtype=bool)
    used[at[known]] = True
    number = np.cumsum(used) - 1
    left, left_column = row[owner[known]], number[at[known]]
    held = used[column]
    right, right_column = np.repeat(np.arange(len(members)), members)[held], number[column[held]]
    by_left, by_right = np.argsort(left_column, kind="stable"), np.argsort(right_column, kind="stable")
    left, left_column = left[by_left], left_column[by_left]
    right, right_column = right[by_right], right_column[by_right]
    common = np.zeros((len(chosen), len(members)), dtype=np.float32)
    for start in range(0, int(used.sum()), COLUMNS_AT_ONCE):
        sides = []
        for rows, columns, height in ((left, left_column, len(chosen)), (right, right_column, len(members))):
            a, b = np.searchsorted(columns, [start, start + COLUMNS_AT_ONCE])
            side = np.zeros((height, COLUMNS_AT_ONCE), dtype=np.float32)
            side[rows[a:b], columns[a:b] - start] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    total = size[chosen][:, None] + members[None, :]
    linked = np.argwhere(common * (100 + percent) >= percent * total)
    return np.stack([chosen[linked[:, 0]], linked[:, 1]], axis=1)


def _forest(links: np.ndarray, count: int) -> list[tuple[int, int]]:
    """Links that connect what the given links connect, one at most for each set."""
    parent = list(range(count))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in links.tolist():
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [(x, root(x)) for x in range(count) if parent[x] != x]


def _token_sets(column: pa.ChunkedArray) -> TokenSets:
    values = column.to_pylist()
    offsets = np.concatenate([[0], np.cumsum([len(value) // 8 for value in values], dtype=np.int64)])
    return TokenSets(np.frombuffer(b"".join(values), dtype=np.uint64), offsets.astype(np.int64))


def _family_links(families: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links between sets of one family; each pair of its groups is one unit of work."""
    one = F.pmod(F.hash("set_id"), F.col("groups"))
    other = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    rows = (families.withColumn("own", one).withColumn("other", other)
            .select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    "own", "set_id", "doc_id").join(tokens, ["doc_id", "set_id"]))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        first, second = key[1].as_py(), key[2].as_py()
        own, ids = table.column("own").to_numpy(), table.column("set_id").to_numpy()
        left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
        links = []
        if len(left) and len(right):
            found = overlaps(_token_sets(table.column("tokens").take(pa.array(left))),
                             _token_sets(table.column("tokens").take(pa.array(right))), percent, first == second)
            links = _forest(np.stack([left[found[:, 0]], right[found[:, 1]]], axis=1), len(ids))
        a, b = (np.array(links, dtype=np.int64).reshape(-1, 2)).T
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})
    return rows.groupBy("family", "i", "j").applyInArrow(run, "a long, b long")


def ngram_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by shingles of ``words`` words and a similarity of ``percent`` per cent.

    Returns (doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id,
    text; more columns are ignored). Words are split at ASCII white space, with
    A-Z in lower case. A text with fewer words is one shingle; a null or empty
    text, or one of white space alone, has no shingle and forms a class of its
    own. component_id is the smallest doc_id of the class. A row without doc_id is
    returned under the number that ``tables.document_number`` gives it; a repeated
    doc_id gives a row for each of its rows. Sets are told apart by 64-bit hashes. The similarity must be at least 75 per cent.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"similarity of {percent} per cent; it must be from {LEAST_PERCENT} to 100")
    docs = docs.select(document_number().alias("doc_id"), "text")
    members, _ = write_stage(document_sets(docs, words), "document_sets")
    rows = _signature_rows(docs, words, percent)
    shared, _ = write_stage(rows.repartition("signature").sortWithinPartitions("signature", "set_id").mapInArrow(
        _shared, "signature long, set_id long, needed int"), "shared_signatures")
    by_set = members.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    families, _ = write_stage(_families(shared).join(by_set, "set_id"), "families")
    links = _family_links(families, tokens_of(docs, families.select("doc_id"), words), percent)
    return name_classes(members, links)
