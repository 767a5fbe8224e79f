"""Queries that run the corpus operators on Parquet tables with production parameters.

The data directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    monotonically_increasing_id,
    regexp_extract,
    sha1,
    sha2,
    size,
    sort_array,
)

from parcelake.llm import warc
from parcelake.llm.fuzzy_lines import drop_repeated_lines
from parcelake.llm.hyperminhash import group_near_duplicates
from parcelake.llm.likelihood_ratio import evaluate_quality
from parcelake.llm.nbsvm import fit_classifier
from parcelake.llm.packing import pack_pieces
from parcelake.llm.ppm import score_documents
from parcelake.llm.pseudonyms import pseudonymize
from parcelake.llm.tables import read_table, store
from parcelake.llm.text import in_fold
from parcelake.llm.tokenizing import tokenize_and_chunk
from parcelake.llm.url_templates import Rule, classify_urls
from parcelake.llm.winnowing import find_benchmark_passages
from parcelake.scratch import new_scratch_folder

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.parcelake.pseudonym.secret"
DEMO_SECRET = "for trials only"

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Hostname keywords and title symbol sequences that label a page as bad.
SPAM_HOST_PATTERN = r"(?i)://[^/?#]*\b(?:ads|adult|bets|casino|pills|porn|spam)\b"
JUNK_TITLE_PATTERN = r"[!#$%*]{2}|(?:&amp;){2}|&&|\|[^|]*\|[^|]*\|"

NEAR_DUPLICATE_PERCENT = 85
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 2048


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by the longest matching rule, falling back to its path template.

    Template training labels come from the rules and from host and title heuristics.
    """
    title = regexp_extract("html", "<title>([^<]*)", 1)
    is_bad = col("url").rlike(SPAM_HOST_PATTERN) | title.rlike(JUNK_TITLE_PATTERN)
    return classify_urls(
        read_table(spark, data_dir, "pages").withColumn("bad", is_bad), URL_RULES
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and count the replaced values."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms.", SECRET_SETTING
        )
    result = pseudonymize(
        read_table(spark, data_dir, "documents"), secret or DEMO_SECRET
    )
    return result.select(
        "doc_id", "text", size("replaced").cast("long").alias("n_replaced")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality using rules and similarity to documents labelled as good."""
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    return evaluate_quality(read_table(spark, data_dir, "documents"), positive_labels)


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return payload sizes and digests."""
    pages = read_table(spark, data_dir, "pages")
    index = warc.write_archives(pages, folder or new_scratch_folder(spark, "trial"))
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = (
        warc.read_records(index).withColumns(payload_columns).drop("payload", "url")
    )
    resolved = warc.resolve_revisits(records, list(payload_columns))
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-gram benchmark overlaps and summarize the matched items."""
    matches = find_benchmark_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_PERCENT
    )


def with_quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted`` from a classifier trained without the ``held_out`` third."""
    held_out = in_fold("doc_id", folds=3, fold=1)
    train_labels = labels.filter(~held_out).select(
        "doc_id", col("quality").alias("label")
    )
    return (
        fit_classifier(documents, train_labels)
        .classify(documents)
        .withColumn("held_out", held_out)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by how likely it is to be labelled as good."""
    scored = with_quality_scores(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", "held_out", "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out one seventh."""
    held_out = in_fold("doc_id", folds=7, fold=2)
    scores = score_documents(
        read_table(spark, data_dir, "documents"), training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _tokenize_documents(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_chunk(
        documents, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )


def pack_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence, offset and token ``ids`` of each document chunk.

    The ids are joined back after packing to keep them out of the packing shuffles.
    """
    chunks = _tokenize_documents(documents, tokenizer_dir)
    chunks = store(chunks.withColumn("piece", monotonically_increasing_id()))
    assignments = pack_pieces(chunks.drop("ids"), SEQUENCE_LENGTH)
    return chunks.join(
        assignments.select("piece", "sequence_id", "offset"), "piece"
    ).drop("piece")


def plan_sequences(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum instead of its ids."""
    chunks = _tokenize_documents(documents, tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_LENGTH,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into 2048-token sequences."""
    return plan_sequences(read_table(spark, data_dir, "documents"))
