"""Ranked lexical search of many queries at once, with shared work done once.

Queries over one collection repeat each other's terms. Sets of terms that several
queries share are therefore found first and arranged as a graph: a node is either
a set of terms that always occur together in the queries, or the union of two
other nodes, and every query is the sum of a few nodes. For a batch of documents
each node's partial scores are added up once, and every query that holds the node
uses them.

Scores are 64-bit integers, so partial sums in any order give the same result.
The documents are scanned twice, for the counts behind the weights and for the
scores; each task keeps the best documents of every query, so what is shuffled
doesn't depend on the number of documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from riskframe.llm.shingles import separators, text_chunks, word_hashes

#: All ASCII characters but letters and digits end a term.
BETWEEN_TERMS = separators(bytes(c for c in range(128) if not chr(c).isalnum()))
#: Queries are searched in blocks of about this many terms, which bounds what every task holds.
BLOCK_TERMS = 100_000
#: Partial scores that a task holds at a time, over all nodes and some documents.
CELLS = 4_000_000


class TermGraph(NamedTuple):
    """Shared term sets of a block of queries.

    ``terms`` are the sorted term hashes and ``node_of`` the node that each belongs to.
    Node ``leaves + i`` is the sum of the two nodes ``unions[i]``; ``queries`` lists
    every query's nodes, and their terms, repeats included, are the query's terms.
    """

    terms: np.ndarray
    node_of: np.ndarray
    leaves: int
    unions: list[tuple[int, int]]
    queries: list[list[int]]


def term_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """The hash of every term of every text, in order."""
    found = []
    for data, offsets in text_chunks(pa.array(texts, pa.large_string())):
        terms, first = word_hashes(data, offsets, BETWEEN_TERMS)
        found += np.split(terms, first[1:-1])
    return found


def share_terms(queries: list[np.ndarray]) -> TermGraph:
    """Find the term sets that queries share.

    Terms that occur equally often in exactly the same queries form the leaves. A
    query lists its leaves from the most to the least shared one, and neighbours
    that occur together more than once, in one query or several, are united until
    no such pair is left. Work and memory are in proportion to the queries' length.
    """
    terms = np.unique(np.concatenate([*queries, np.zeros(0, np.uint64)]))
    uses = defaultdict(list)
    for number, query in enumerate(queries):
        held, times = np.unique(query, return_counts=True)
        for term, count in zip(np.searchsorted(terms, held).tolist(), times.tolist()):
            uses[term].append((number, count))
    leaf_of: dict[tuple, int] = {}
    node_of = np.array([leaf_of.setdefault(tuple(uses[term]), len(leaf_of)) for term in range(len(terms))], np.int64)
    lists: list[list[int]] = [[] for _ in queries]
    for users, leaf in sorted(leaf_of.items(), key=lambda item: (-len(item[0]), item[1])):
        for number, count in users:
            lists[number] += [leaf] * count
    unions: dict[tuple[int, int], int] = {}
    while True:
        pairs = Counter(pair for nodes in lists for pair in zip(nodes, nodes[1:]))
        if max(pairs.values(), default=1) == 1:
            return TermGraph(terms, node_of, len(leaf_of), list(unions), lists)
        lists = [_united(nodes, pairs, unions, len(leaf_of)) for nodes in lists]


def _united(nodes: list[int], pairs: Counter, unions: dict[tuple[int, int], int], leaves: int) -> list[int]:
    """Unite repeated pairs of neighbours; a node stays for its right neighbour if that pair is more frequent."""
    out, at = [], 0
    while at < len(nodes):
        pair = tuple(nodes[at:at + 2])
        if pairs[pair] > 1 and pairs[pair] >= pairs[tuple(nodes[at + 1:at + 3])]:
            out.append(unions.setdefault(pair, leaves + len(unions)))
            at += 2
        else:
            out.append(nodes[at])
            at += 1
    return out


class TermCounts(NamedTuple):
    """Occurrences of known terms in several texts, one row per text and term, and every text's number of terms."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray
    lengths: np.ndarray


def count_terms(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> TermCounts:
    """Count those terms of some texts whose hashes are in the sorted array ``terms``."""
    hashes, first = word_hashes(data, offsets, BETWEEN_TERMS)
    lengths = np.diff(first)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[at] == hashes
    cells, times = np.unique(np.repeat(np.arange(len(lengths)), lengths)[known] * len(terms) + at[known],
                             return_counts=True)
    return TermCounts(cells // len(terms), cells % len(terms), times, lengths)


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and the documents that hold each of ``terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in batches:
            for data, offsets in text_chunks(batch.column(0)):
                found = count_terms(data, offsets, terms)
                totals[:-2] += np.bincount(found.term, minlength=len(terms))
                totals[-2:] += np.count_nonzero(found.lengths), found.lengths.sum()
        place = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(place), pa.array(totals[place])], ["place", "total"])
    totals = np.zeros(len(terms) + 2, dtype=np.int64)
    for row in docs.select("text").mapInArrow(run, "place long, total long").groupBy("place").agg(
            F.sum("total").alias("total")).collect():
        totals[row.place] = row.total
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _node_scores(graph: TermGraph, found: TermCounts, weights: np.ndarray, n_docs: int, n_terms: int) -> list[np.ndarray]:
    """Every node's partial score of every text."""
    length_part = np.array([25 + 75 * length * n_docs // n_terms for length in found.lengths.tolist()], dtype=np.int64)
    part = weights[found.term] * (1_000_000_000 * found.times // (1000 * found.times + 8 * length_part[found.text]))
    texts = len(found.lengths)
    leaves = np.zeros(graph.leaves * texts, dtype=np.int64)
    np.add.at(leaves, graph.node_of[found.term] * texts + found.text, part)
    nodes = list(leaves.reshape(graph.leaves, texts))
    for a, b in graph.unions:
        nodes.append(nodes[a] + nodes[b])
    return nodes


class _Best:
    """The k best (score, doc_id) of every query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.floor = k, np.ones(queries, dtype=np.int64)
        self.query, self.score, self.doc = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = (np.concatenate(pair) for pair in (
            (self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.query, self.score, self.doc = query[rank < self.k], score[kept], doc[kept]
        last = rank[rank < self.k] == self.k - 1
        self.floor[self.query[last]] = self.score[last]


def _search_block(docs: DataFrame, ids: list, queries: list[np.ndarray], k: int, result: StructType) -> DataFrame:
    graph = share_terms(queries)
    n_docs, n_terms, holding = _statistics(docs, graph.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1))) for held in holding.tolist()],
                       dtype=np.int64)
    id_type = to_arrow_type(result["item_id"].dataType)
    rows = max(1, CELLS // (graph.leaves + len(graph.unions)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(ids), k)
        for batch in (whole.slice(start, rows) for whole in batches for start in range(0, len(whole), rows)):
            doc_ids, first = batch.column(0).to_numpy(), 0
            for data, offsets in text_chunks(batch.column(1)):
                numbers = doc_ids[first:first + len(offsets) - 1]
                first += len(numbers)
                nodes = _node_scores(graph, count_terms(data, offsets, graph.terms), weights, n_docs, max(1, n_terms))
                queries, places, scores = [], [], []
                for query, held in enumerate(graph.queries):
                    total = reduce(np.add, (nodes[node] for node in held))
                    place = np.flatnonzero(total >= best.floor[query])
                    queries.append(np.full(len(place), query))
                    places.append(place)
                    scores.append(total[place])
                best.add(np.concatenate(queries), np.concatenate(scores), numbers[np.concatenate(places)])
        yield pa.record_batch([pa.array([ids[query] for query in best.query.tolist()], id_type), pa.array(best.doc),
                               pa.array(best.score)], ["item_id", "doc_id", "score"])
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, result)


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and terms of the queries, some at a time; only one block is in memory."""
    ids, queries, held = [], [], 0
    rows = items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator()
    for item_id, same in groupby(rows, key=lambda row: row.item_id):
        terms = np.concatenate(term_hashes([row.text for row in same]))
        if not len(terms):
            continue
        ids.append(item_id)
        queries.append(terms)
        held += len(terms)
        if held >= BLOCK_TERMS:
            yield ids, queries
            ids, queries, held = [], [], 0
    if ids:
        yield ids, queries


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for every item: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``items`` item_id and text; more columns are
    ignored. Terms are runs of ASCII letters, digits and all characters beyond
    ASCII, with A-Z in lower case. A document scores for each of an item's terms
    that it holds, more the rarer the term, the more often it occurs and the
    shorter the document; a term that an item repeats counts each time. Ranks start
    at 1, equal scores go by ascending doc_id, and documents that score 0 are left
    out, so an item without known terms has no rows.

    Null and empty texts have no terms. Documents without a doc_id are counted but
    not ranked; rows with one doc_id are ranked each by its own text. Items that
    are repeated whole count once, and different texts under one item_id (null
    is an id like others) make one query of all their terms.
    """
    item_id = StructField("item_id", items.schema["item_id"].dataType)
    result = StructType([item_id]).add("doc_id", "long").add("score", "long")
    found = [_search_block(docs, ids, queries, k, result) for ids, queries in _blocks(items)]
    best = reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], result)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
