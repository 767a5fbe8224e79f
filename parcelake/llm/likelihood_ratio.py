"""Quality filtering with heuristic rules and a likelihood ratio against trusted documents.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023), with a fixed threshold in place of resampling. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    col,
    concat,
    concat_ws,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    log,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from parcelake.llm.tables import broadcast_if_small, with_columns_no_inline, store
from parcelake.llm.text import let, null_to_empty, split_words
from parcelake.operators.joins import lookup_join
from parcelake.scratch import scratch_scope

# Weights are fixed-point integers (thousandths of a nat), so sums are order-independent.
_WEIGHT_SCALE = 1000
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings.

    ``threshold`` is in nats per n-gram, and ``smoothing`` in n-grams per bucket. The default
    threshold is slightly negative because all log ratios are close to zero in a clean corpus.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    buckets: int = 1 << 16
    smoothing: float = 8.0
    threshold: float = -0.1


def evaluate_quality(
    documents: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each row, using the documents in ``trusted_ids`` as reference.

    Words are split on ASCII whitespace. Returns ``doc_id`` and:

    ``n_words``, ``word_chars``, ``n_symbols``
        The number of words, of code points in those words, and of ``#*$%&|<>`` characters.
    ``n_dup_lines``, ``n_repeat_words``
        The number of non-blank lines that duplicate an earlier line, and of words covered by a
        repeated trigram.
    ``base_failed``
        Whether the document has too few words or too high a share of repeated words.
    ``log_ratio``
        The mean of log p(trusted) - log p(corpus) over the hashed n-grams.
    ``kept``
        Whether the base rules pass and the ratio meets the threshold.

    Null text is treated as empty: its counts and ratio are 0 and it fails the base rules. Without
    trusted words, every ratio is 0. Duplicate rows are each counted and returned. A row with a
    null id is never trusted.
    """
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    weights = _learn_weights(texts, trusted_ids, rules)

    def add_weight(acc: Column, ngram: Column) -> Column:
        return acc + weights[pmod(ngram, rules.buckets).cast("int")]

    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    total_weight = aggregate("ngrams", lit(0).cast("long"), add_weight)
    metrics = with_columns_no_inline(
        _with_ngrams(texts)
        .withColumn("triples", _extend_ngram_hashes("pairs", "singles", 2))
        .withColumns({"ordered": sort_array("triples"), "lines": lines}),
        n_words=size("words"),
        word_chars=length(concat_ws("", "words")),
        n_symbols=length(regexp_replace(concat_ws("", "marks"), "[^#*$%&|<>]+", "")),
        n_dup_lines=size("lines") - size(array_distinct("lines")),
        n_repeat_words=_count_words_in_repeats(col("triples"), col("ordered")),
        log_ratio=total_weight / _WEIGHT_SCALE / greatest(size("ngrams"), lit(1)),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    return metrics.withColumns(
        {name: col(name).cast("long") for name in count_cols}
    ).select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        (~base_failed & (col("log_ratio") >= rules.threshold)).alias("kept"),
        "log_ratio",
    )


def _hash_tokens(tokens_col: str) -> Column:
    return transform(tokens_col, lambda token: xxhash64(token))


def _extend_ngram_hashes(ngrams_col: str, unigrams_col: str, n: int) -> Column:
    """Build (n + 1)-gram hashes from n-gram and unigram hashes."""
    count = greatest(size(unigrams_col) - n, lit(0))
    prefixes = F.slice(ngrams_col, 1, count)
    suffixes = F.slice(unigrams_col, n + 1, count)
    return zip_with(prefixes, suffixes, lambda prefix, suffix: xxhash64(prefix, suffix))


def _with_ngrams(texts: DataFrame) -> DataFrame:
    """Add the hashed ``ngrams``: word unigrams, word bigrams and punctuation runs (``marks``)."""
    punctuation = regexp_extract_all("text", lit(r"\p{Punct}+"), 0)
    return (
        texts.withColumns({"words": split_words("text"), "marks": punctuation})
        .withColumn("singles", _hash_tokens("words"))
        .withColumn("pairs", _extend_ngram_hashes("singles", "singles", 1))
        .withColumn("ngrams", concat("singles", "pairs", _hash_tokens("marks")))
    )


def _learn_weights(
    texts: DataFrame, trusted_ids: DataFrame, rules: QualityRules
) -> Column:
    """Return a constant array of per-bucket log ratios, computed from counts over all documents.

    Smoothing shrinks the log ratios of sparse buckets towards zero, so n-grams that happen to be
    missing from a small trusted set are not over-penalized. At most ``rules.buckets`` rows are
    collected to the driver.
    """
    with scratch_scope(texts.sparkSession):
        trusted = store(
            trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
        )
        counts = store(
            _with_ngrams(lookup_join(texts, broadcast_if_small(trusted), "doc_id"))
            .select("trusted", explode_outer("ngrams").alias("ngram"))
            .groupBy(pmod("ngram", lit(rules.buckets)).alias("bucket"))
            .agg(F.count("trusted").alias("target"), F.count("ngram").alias("raw"))
        ).filter("raw > 0")
        trusted_total, corpus_total = counts.agg(F.sum("target"), F.sum("raw")).first()
        expected = col("raw") * (trusted_total / corpus_total if corpus_total else 0.0)
        ratio = (col("target") + rules.smoothing) / (expected + rules.smoothing)
        weight = F.round(log(ratio) * _WEIGHT_SCALE).cast("long")
        bucket_weights = dict(counts.select("bucket", weight).collect())
    weights_csv = ",".join(
        str(bucket_weights.get(bucket, 0)) for bucket in range(rules.buckets)
    )
    return split(lit(weights_csv), ",").cast("array<long>")


def _count_words_in_repeats(ngrams: Column, sorted_ngrams: Column) -> Column:
    """Count the words covered by an n-gram whose hash occurs more than once, in O(n log n).

    Singletons (n-grams that occur exactly once) are listed in text order, so a single pass with a
    pointer into that list is enough to check each n-gram for membership.
    """

    def make_state(pointer: Column, overlap: Column, total: Column) -> Column:
        return struct(
            pointer.alias("pointer"), overlap.alias("ahead"), total.alias("total")
        )

    def count_covered(singletons: Column) -> Column:
        def update_state(acc: Column, ngram: Column) -> Column:
            pointer = acc["pointer"]
            overlap = acc["ahead"]
            total = acc["total"]
            if_singleton = make_state(pointer + 1, greatest(overlap - 1, lit(0)), total)
            if_repeated = make_state(
                pointer, lit(_REPEAT_WINDOW - 1), total + _REPEAT_WINDOW - overlap
            )
            return when(get(singletons, pointer) == ngram, if_singleton).otherwise(
                if_repeated
            )

        return aggregate(ngrams, make_state(lit(0), lit(0), lit(0)), update_state)[
            "total"
        ]

    def count_if_repeated(duplicates: Column) -> Column:
        singletons = array_except(ngrams, duplicates)
        return when(size(duplicates) > 0, let(singletons, count_covered)).otherwise(0)

    return let(
        F.filter(sorted_ngrams, lambda ngram, i: ngram == get(sorted_ngrams, i + 1)),
        count_if_repeated,
    )
