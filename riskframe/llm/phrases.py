"""Collocations: phrases whose words occur together far more often than their parts do elsewhere.

Only phrases with a least support matter, but most word sequences of a large
collection are rare, so the search goes by shards:

1. The input partitions are dealt to a few shards. With the support lowered in
   proportion, a phrase that is frequent overall is frequent in one shard at least.
   Each shard is mined completely: words and pairs first, then longer phrases,
   whose pairs must all be frequent themselves.
2. What is frequent in any shard is a candidate. The shards' counts of a phrase lie
   side by side after one shuffle, so their sum is its exact number of occurrences.
3. Up to here a phrase is a 64-bit number. It comes with the mark of one text that
   holds it, and a last scan reads the frequent phrases' words from those texts.

Shards are mined by many tasks each, so their number, and with it the lowered
support, doesn't depend on the size of the collection.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.bitmaps import bitmap_of, may_hold
from riskframe.llm.shingles import find_words, mix, separators, span_hashes, text_chunks
from riskframe.sources.sinks import write_stage

SHARDS = 4
#: Texts are marked by a number of this many bits.
MARK_BITS = 16
FILTER_BITS = 1 << 27
#: Phrases that a task gathers before it adds them up.
GATHERED = 1 << 21
#: Rows that a task hands to Spark at a time.
BATCH_ROWS = 1 << 16

ENDS_PIECE = separators(b".,;:!?\x0a\x0b\x0c\x0d")
ENDS_WORD = ENDS_PIECE | separators(b"\x20\x09")
_FOLD = np.uint64(0xD6E8FEB86659FD93)


class Pieces(NamedTuple):
    """Words of several texts: their normal form, where each starts in it, and how many are left in its piece.

    ``hashes`` tell equal words of one language; ``text`` is the place of the word's text.
    """

    normal: np.ndarray
    starts: np.ndarray
    left: np.ndarray
    hashes: np.ndarray
    text: np.ndarray


def split_pieces(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> Pieces:
    """Cut texts into pieces and words; the normal form has A-Z in lower case and one space after each word."""
    words = find_words(data, offsets, ENDS_WORD)
    breaks = ENDS_PIECE[np.append(data, np.uint8(0))].astype(np.int64)
    np.add.at(breaks, offsets, 1)
    piece = np.cumsum(breaks)[words.starts]
    left = np.searchsorted(piece, piece, "right") - np.arange(len(piece))
    sizes = words.ends - words.starts + 1
    starts = np.concatenate([[0], np.cumsum(sizes)])
    normal = np.append(words.lower, np.uint8(32))[np.arange(starts[-1]) + np.repeat(words.starts - starts[:-1], sizes)]
    normal[starts[1:] - 1] = 32
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    return Pieces(normal, starts, left, mix(span_hashes(words.lower, words.starts, words.ends) + languages[text]), text)


def phrase_hashes(pieces: Pieces, longest: int) -> list[np.ndarray]:
    """For each length up to ``longest``, a number for the phrase that starts at each word, where its piece allows it."""
    found = [pieces.hashes]
    for length in range(2, longest + 1):
        found.append(mix(found[-1][:-1] * _FOLD + pieces.hashes[length - 1:]) if len(found[-1]) else found[-1])
    return found


def in_batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in pieces that take little memory on their way to Spark."""
    return (rows.slice(start, BATCH_ROWS) for start in range(0, len(rows), BATCH_ROWS))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Pieces, np.ndarray]]:
    """Some rows at a time, with their words and the mark of each word's text."""
    for batch in batches:
        first, languages = 0, batch.column("language_hash").to_numpy().view(np.uint64)
        for data, offsets in text_chunks(batch.column("text")):
            rows = slice(first, first + len(offsets) - 1)
            first = rows.stop
            pieces = split_pieces(data, offsets, languages[rows])
            yield batch[rows], pieces, batch.column("mark")[rows].to_numpy()[pieces.text]


def _frequent(docs: DataFrame, lengths: range, support: int, known: np.ndarray | None = None) -> DataFrame:
    """(phrase, seen, mark): phrases with the support, their occurrences, and the mark of a text that holds them.

    With ``known``, only phrases whose pairs are all in that bitmap are counted.
    """
    held = None if known is None else docs.sparkSession.sparkContext.broadcast(known)

    def added_up(phrases: list[np.ndarray], marks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, first, seen = np.unique(np.concatenate(phrases), return_index=True, return_counts=True)
        shard = TaskContext.get().partitionId() % SHARDS
        packed = (seen * SHARDS + shard << MARK_BITS) + np.concatenate(marks)[first]
        return in_batches(pa.record_batch([pa.array(found.view(np.int64)), pa.array(packed)], ["phrase", "packed"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, marks, size = [], [], 0
        for _, pieces, mark in _texts(batches):
            hashes = phrase_hashes(pieces, lengths[-1])
            pairs = None if held is None else may_hold(held.value, FILTER_BITS, hashes[1].view(np.int64))
            for length in lengths:
                chosen = pieces.left[:len(hashes[length - 1])] >= length
                for k in range(length - 1 if pairs is not None else 0):
                    chosen &= pairs[k:k + len(chosen)]
                phrases.append(hashes[length - 1][chosen])
                marks.append(mark[:len(chosen)][chosen])
                size += len(phrases[-1])
            if size >= GATHERED:
                yield from added_up(phrases, marks)
                phrases, marks, size = [], [], 0
        if size:
            yield from added_up(phrases, marks)
    # Tasks have added up their own rows; dealing them out before grouping keeps these rows small.
    rows = docs.mapInArrow(run, "phrase long, packed long").repartition("phrase").selectExpr(
        "phrase", f"packed >> {MARK_BITS + SHARDS.bit_length() - 1} as seen",
        f"packed >> {MARK_BITS} & {SHARDS - 1} as shard", f"packed & {(1 << MARK_BITS) - 1} as mark")
    by_shard = [F.sum(F.when(F.col("shard") == shard, F.col("seen")).otherwise(0)) for shard in range(SHARDS)]
    counts = rows.groupBy("phrase").agg(F.greatest(*by_shard).alias("in_one_shard"), F.sum("seen").alias("seen"),
                                        F.min("mark").alias("mark"))
    candidates = counts.where(F.col("in_one_shard") >= -(-support // SHARDS))
    return write_stage(candidates.where(F.col("seen") >= support).drop("in_one_shard"), "frequent_phrases")[0]


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32).tobytes()),
                                       pa.py_buffer(taken.tobytes()))


def _names(docs: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """(number, lang, phrase, words): the words of the frequent phrases, and of few others.

    Each phrase is read from the texts with its mark. One row per language and group
    of texts has no number but the number of their words.
    """
    keys = frequent.select(F.expr("explode(array(phrase ^ mark, shiftrightunsigned(phrase, 32) ^ shiftleft(phrase, 32) ^ mark))").alias("key"))
    held = docs.sparkSession.sparkContext.broadcast(bitmap_of(keys, F.col("key"), FILTER_BITS))

    def wanted(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
        found = np.flatnonzero(may_hold(held.value, FILTER_BITS, hashes.view(np.int64) ^ marks))
        half = np.uint64(32)
        turned = (hashes[found] >> half ^ hashes[found] << half).view(np.int64)
        return found[may_hold(held.value, FILTER_BITS, turned ^ marks[found])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, pieces, marks in _texts(batches):
            per_text = np.bincount(pieces.text, minlength=len(batch))
            totals = pa.table({"lang": batch.column("lang"), "words": per_text}).group_by("lang").aggregate([("words", "sum")])
            yield pa.record_batch([pa.nulls(len(totals), pa.int64()), totals["lang"].combine_chunks(),
                                   pa.nulls(len(totals), pa.string()), totals["words_sum"].combine_chunks()], NAMES)
            for length, hashes in enumerate(phrase_hashes(pieces, longest), 1):
                word = wanted(hashes, marks[:len(hashes)])
                word = word[pieces.left[word] >= length]
                found, first = np.unique(hashes[word], return_index=True)
                word = word[first]
                phrases = _strings(pieces.normal, pieces.starts[word], pieces.starts[word + length] - 1)
                yield pa.record_batch([pa.array(found.view(np.int64)), batch.column("lang").take(pa.array(pieces.text[word])),
                                       phrases, pa.nulls(len(found), pa.int64())], NAMES)
    return docs.mapInArrow(run, "number long, lang string, phrase string, words long")


NAMES = ["number", "lang", "phrase", "words"]


def phrase_counts(docs: DataFrame, support: int, longest: int) -> DataFrame:
    """(lang, phrase, seen): exact occurrences of all phrases with the given support, and of all words under ''."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumns({
        "language_hash": F.xxhash64("lang"), "mark": F.xxhash64("text").bitwiseAND((1 << MARK_BITS) - 1)})
    frequent = _frequent(docs, range(1, 3), support)
    if longest > 2:
        pairs = bitmap_of(frequent, F.col("phrase"), FILTER_BITS)
        frequent = frequent.unionAll(_frequent(docs, range(3, longest + 1), support, pairs))
    names, _ = write_stage(_names(docs, frequent, longest), "phrase_names")
    named = names.where("number is not null").select("number", "lang", "phrase").distinct()
    totals = names.where("number is null").groupBy("lang").agg(F.sum("words").alias("seen"))
    return frequent.join(named, frequent.phrase == named.number).select(named.lang, named.phrase, "seen").unionAll(
        totals.select("lang", F.lit(""), "seen"))


def _part(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` has text and lang; more columns are ignored. Texts are cut at sentence
    marks and line ends, then at blanks, with A-Z in lower case; a phrase has 2 to
    ``longest`` words of one piece and occurs ``support`` times or more. It is cut in
    two where it holds together least: its first part occurs l times, the rest r
    times, the whole a times, and the score is 2,000,000 a / (l + r), rounded down.
    Phrases that mostly (80%) occur inside a longer one are left out. Equal scores go
    by a, the greater first, then by phrase. n counts all words of the language.

    A null lang is the language und. Null and empty texts have no words; repeated
    texts count each time. A language without frequent phrases has no rows.
    """
    counted, _ = write_stage(phrase_counts(docs, support, longest), "phrase_counts")
    counted = counted.withColumn("words", F.when(F.col("phrase") == "", F.array()).otherwise(F.split("phrase", " ")))
    phrases = counted.where(F.size("words") > 1).withColumnRenamed("seen", "a")
    first, rest = (counted.select("lang", F.col("phrase").alias(part), F.col("seen").alias(seen))
                   for part, seen in (("first", "l"), ("rest", "r")))
    size = F.size("words")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"),
                    _part(F.col("k") + 1, size - F.col("k")).alias("rest"))
            .join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
            .withColumn("score", F.expr("(cast(2000000 as decimal(7, 0)) * a) div (l + r)")))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = (phrases.where(size > 2)
              .select("lang", F.explode(F.array(_part(1, size - 1), _part(2, size - 1))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counted.where("phrase = ''").select("lang", F.col("seen").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
