"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is
written as Parquet and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import normal_words, remove_documents
from riskframe.llm.language import fit_language_model, identify_languages
from riskframe.llm.ngram_join import ngram_classes
from riskframe.llm.packing import pack_documents
from riskframe.llm.tables import read_table
from riskframe.sources.sinks import write_stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that language identification rejects: empty ones, and those in no known language."""
    model = fit_language_model(docs)
    rows = docs.select("text", F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document"))
    return identify_languages(rows, model).where("not rejected").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by 80% common five-word shingles, keep the one with the smallest doc_id.

    Documents without a doc_id come last, and one of several rows with the smallest doc_id stays. Texts
    without words are not linked to any other.
    """
    # Hashing a single number is one-to-one, so every row has a key of its own.
    keyed, _ = write_stage(docs.select(F.xxhash64(F.monotonically_increasing_id()).alias("row_key"), F.struct(
        *(F.col(f"`{name}`") for name in docs.columns)).alias("document")), "keyed_documents")
    classes = ngram_classes(keyed.select(F.col("row_key").alias("doc_id"), "document.text"), words=5, percent=80)
    rank = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row_key")
    first = (classes.join(keyed.select("row_key", rank.alias("rank")), classes.doc_id == F.col("row_key"))
             .groupBy("component_id").agg(F.min("rank").alias("rank")).select("rank.row_key"))
    return keyed.join(first, "row_key", "left_semi").select("document.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item.

    Shorter items don't count: clean documents hold one or two common words too.
    """
    items = read_table(spark, data_dir, "benchmark").where(F.size(normal_words(F.col("text"))) >= 10)
    return remove_documents(docs, items, size=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs, _ = write_stage(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
