"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns. See
each operator's docstring for how it handles null or empty text and null ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from parcelake.llm import queries
from parcelake.llm.fuzzy_lines import drop_repeated_lines
from parcelake.llm.hyperminhash import group_near_duplicates
from parcelake.llm.tables import broadcast_if_small, read_table, store
from parcelake.llm.winnowing import find_benchmark_passages
from parcelake.operators.joins import null_safe_join
from parcelake.scratch import discard, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Scoring runs eagerly in small batches, regardless of downstream write settings.
    """
    scored = queries.with_quality_scores(
        _nest_other_columns(docs), read_table(spark, sf_dir, "labels")
    )
    return store(_unnest_other_columns(scored.filter("predicted = 1"), docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines, drop documents that lose every line, and recompute ``n_chars``."""
    deduplicated = drop_repeated_lines(_nest_other_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    cleaned_docs = _unnest_other_columns(deduplicated, docs)
    if "n_chars" in docs.columns:
        return cleaned_docs.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned_docs


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each group.

    Rows with the same id are kept or dropped together.
    """
    return _exclude_documents(docs, group_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    matches = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, matches.filter("n_hit > 0"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of document tokens a position in a 2048-token sequence.

    Chunks include their token ``ids``, so ``assemble_sequences`` needs no other table.
    """
    return queries.pack_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    source = docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as retain:
            previous, docs = docs, retain(store(stage(spark, docs, sf_dir)))
        if previous is not source:
            discard(previous)
    return docs


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that operators cannot overwrite them."""
    passthrough_cols = (docs[f"`{name}`"] for name in docs.drop("text").columns)
    return docs.select("doc_id", "text", struct(*passthrough_cols).alias("others"))


def _unnest_other_columns(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    return rows.select("text", "others.*").select(
        *(f"`{name}`" for name in reference_df.columns)
    )


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(store(rejected.select("doc_id").distinct()))
    return null_safe_join(docs, rejected_ids, ["doc_id"], "left_anti")
