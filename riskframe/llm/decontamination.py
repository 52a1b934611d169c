"""Benchmark decontamination: find and remove test passages in training documents.

Test items are cut into windows of consecutive words. Their hashes are a small
table that every task holds, the windows of every document are looked up in it
in one scan, and hits are verified against the words themselves. Items with more
windows than tasks should hold are taken in blocks, so documents are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import document_number
from riskframe.sources.sinks import write_stage

#: Windows are sent to all tasks in blocks of about this many, at 50 bytes each; every block takes one scan.
BLOCK_WINDOWS = 2_000_000
#: Everything in ASCII but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; an empty array for null."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), ""),
                      F.array().cast("array<string>"))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """(length, window, item_ids): every ``size`` consecutive words, or all words of a shorter item, with its items."""
    words = items.select("item_id", normal_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    return (words.withColumn("length", F.least(F.size("words"), F.lit(size)))
            .withColumn("start", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
            .groupBy("length", F.expr("array_join(slice(words, start, length), ' ')").alias("window"))
            .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))


def _window_hash(length: int) -> str:
    """Hash of the window that starts at place ``at`` of the array ``numbers``, counted from 0; null beyond its end."""
    numbers = ", ".join(f"get(numbers, at + {k})" for k in range(length))
    return f"if(at + {length} <= size(numbers), xxhash64({numbers}), null)"


def _window_places(docs: DataFrame, windows: DataFrame, lengths: list[int], first: bool) -> DataFrame:
    """(doc_id, n_words, window, start, length) of the places in ``docs`` that some of the windows fit.

    With ``first``, every document also has a row without start. One scan serves all lengths.
    """
    numbers = F.expr("transform(split(window, ' '), w -> xxhash64(w))")
    scanned = (docs.select("doc_id", normal_words(F.col("text")).alias("words"))
               .select("doc_id", "words", F.expr("transform(words, w -> xxhash64(w))").alias("numbers"))
               .select("doc_id", "words", "numbers", F.posexplode_outer("numbers").alias("at", "number")))
    for length in lengths:
        known = (windows.where(F.col("length") == length).select("length", numbers.alias("numbers"))
                 .select(F.expr(_window_hash(length).replace("at + ", "")).alias("hash"),
                         F.col("length").alias(f"met_{length}")).distinct())
        scanned = scanned.join(F.broadcast(known), F.expr(_window_hash(length)) == known.hash, "left").drop("hash")
    # Plain expressions up to here keep the scan in one compiled stage, which never copies a document per window.
    kept = [f"met_{length} is not null" for length in lengths] + (["at is null", "at = 0"] if first else [])
    texts = [F.expr(f"if(met_{length} is null, null, array_join(slice(words, at + 1, {length}), ' '))")
             for length in lengths]
    # The last place of the array is the document's own row.
    texts.append(F.lit(None).cast("string"))
    return (scanned.where(" or ".join(kept))
            .select("doc_id", F.size("words").alias("n_words"), "at", F.array(*texts).alias("texts"))
            .select("doc_id", "n_words", "at", F.posexplode("texts").alias("place", "window"))
            .where("window is not null" + (f" or place = {len(lengths)} and coalesce(at, 0) = 0" if first else ""))
            .select("doc_id", "n_words", "window", F.expr("if(window is null, null, at)").alias("start"),
                    F.size(F.split("window", " ")).alias("length")))


def find_hits(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """(doc_id, n_words, start, length, item_ids) per place of a document that an item's window fits.

    Every document also has one row whose start is null. start counts words from 0.
    """
    windows, _ = write_stage(item_windows(items, size), "item_windows")
    counts = {row["length"]: row["count"] for row in windows.groupBy("length").count().collect()}
    blocks = max(1, -(-sum(counts.values()) // BLOCK_WINDOWS))
    block = F.pmod(F.xxhash64("window"), F.lit(blocks))
    found, _ = write_stage(reduce(DataFrame.unionAll, (
        _window_places(docs, windows.where(block == number), list(counts), first=number == 0)
        for number in range(blocks))), "window_hits")
    hits = found.where("start is not null").join(windows, ["length", "window"]).select(
        "doc_id", "n_words", "start", "length", "item_ids")
    return hits.unionByName(found.where("start is null").select(
        "doc_id", "n_words", "start", "length", F.lit(None).cast("array<string>").alias("item_ids")))


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside any hit) and item_ids (sorted text).

    ``docs`` has doc_id and text, ``items`` has item_id and text. A null text has no
    words; an item without words is never hit and one without id is not named; an
    empty table of items leaves every document clean. A row without doc_id is
    returned under the number that ``tables.document_number`` gives it. Rows that
    repeat a doc_id are judged each by its own text.
    """
    row = F.struct(document_number().alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    hits = find_hits(docs.select(row.alias("doc_id"), "text"), items, size)
    order = Window.partitionBy("doc_id").orderBy("start", "length")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    new = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    spans = hits.where("start is not null").select("doc_id", "start", "length").distinct()
    covered = spans.withColumn("new", new).groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    found = hits.groupBy("doc_id").agg(
        F.first("n_words").cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        # Rows with one doc_id and one text have one result, which is worked out once.
        F.count_if(F.isnull("start")).cast("int").alias("copies"))
    return found.join(covered, "doc_id", "left").select(
        "doc_id.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), "item_ids",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def _row_key() -> Column:
    """Tells rows with different ids or texts apart."""
    return F.xxhash64("doc_id", "text")


def remove_documents(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The documents in which no window of an item occurs, with all their columns.

    Each row is judged by its own text, also where a doc_id is null or repeated.
    """
    hits = find_hits(docs.select(_row_key().alias("doc_id"), "text"), items, size).where("start is not null")
    hit = hits.select(F.col("doc_id").alias("hit_key")).distinct()
    return docs.join(hit, _row_key() == hit.hit_key, "left_anti")


def remove_spans(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """All documents, without the words inside hits and what separates them from the next word."""
    hits = find_hits(docs.select(_row_key().alias("doc_id"), "text"), items, size).where("start is not null")
    spans = hits.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    kept = F.expr(r"""array_join(filter(regexp_extract_all(text,
        '(^[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+|[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*)', 1),
        (part, i) -> not exists(spans, s -> i - lead >= s.start and i - lead < s.start + s.length)), '')""")
    lead = F.expr(r"int(text rlike '^[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]')")
    whole = docs.select(_row_key().alias("doc_id"), "text", lead.alias("lead"),
                        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document"))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(kept)
    return whole.join(spans, "doc_id", "left").select(
        *(text.alias(name) if name == "text" else F.col("document")[name].alias(name) for name in docs.columns))
