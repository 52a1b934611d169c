"""Training-data jobs over the tables documents, pages, benchmark, labels and embeddings.

Each function takes (spark, data_dir) and returns a DataFrame over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import contamination
from riskframe.llm.language import fit_language_model, identify_languages
from riskframe.llm.lexical_search import rank_documents
from riskframe.llm.minhash import near_duplicates
from riskframe.llm.ngram_join import ngram_classes
from riskframe.llm.packing import pack_documents
from riskframe.llm.page_text import extract_main_text, fit_page_model
from riskframe.llm.phrases import collocations
from riskframe.llm.tables import read_table
from riskframe.llm.token_shards import describe_token_shards, write_token_shards
from riskframe.llm.top_products import top_products
from riskframe.llm.url_filter import Rule, judge_urls
from riskframe.llm.warc import read_archives, write_archives
from riskframe.session import stage_path

#: Which hosts and languages the page collection takes; the longest fitting rule decides.
URL_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a web archive record, then read the archives back: one row per record."""
    archives = write_archives(read_table(spark, data_dir, "pages"), stage_path(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"), fit_page_model())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; held_out marks the others.

    Documents without a doc_id are not held out.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", F.expr("coalesce(crc32(cast(doc_id as string)) % 3 = 1, false)").alias("held_out"))
    model = fit_language_model(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 85% of their four-word shingles."""
    return ngram_classes(read_table(spark, data_dir, "documents"), words=4, percent=85)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), capacity=2048)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats ten or more words in a row of a benchmark item."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), size=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    A page's URL ends in the number of the document made from it; the quality and
    toxicity labels of those documents label the URLs that the filter learns from.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    number = F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)[^/0-9]*/?[^/]*$', 1) as bigint)")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.expr("int(quality = 0 or toxic = 1)").alias("blocked"))
    labelled = pages.withColumn("doc_id", number).join(labels, "doc_id").select("url", "blocked")
    return judge_urls(pages, URL_RULES, labelled).select("page_id", "host", "path", "rule", "verdict")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards and read them back: one row per training sequence."""
    docs = read_table(spark, data_dir, "documents")
    # Spark cuts a scan by bytes, so one shard per input partition keeps shards of one size.
    manifest = write_token_shards(docs, stage_path(spark, "token_shards"), shards=docs.rdd.getNumPartitions())
    return describe_token_shards(manifest)


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see what the collection holds about it."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 85% of their five-word shingles, and the one to keep of each."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=5, percent=85)


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two to four words in each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"), support=30, longest=4, top=2000)
