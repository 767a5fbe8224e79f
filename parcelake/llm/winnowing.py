"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003). The
fingerprint of a window of words is the minimum hash of its k-grams. Identical windows have the
same fingerprint, so there are no false negatives. Adjacent windows usually share a fingerprint, so
only two in seven are joined. Hits are expanded to full windows and verified word by word.

Uses only built-in Spark functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from parcelake.llm.tables import broadcast_if_small, store
from parcelake.llm.text import ascii_lower, split_words
from parcelake.operators.joins import lookup_join
from parcelake.scratch import scratch_scope

# All non-alphanumeric ASCII characters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. A shorter, non-empty item is treated as one
    window; each distinct shorter length costs another pass over the documents. Words are runs of
    letters, digits and non-ASCII characters, with only ASCII letters lowercased.

    Returns each document's ``doc_id``, ``n_words``, the merged ``spans`` of matched words
    (zero-based ``start``, exclusive ``end``), their total length ``n_hit``, and the sorted
    ``item_ids``. Null texts have no words. Rows are deduplicated by id and text; a null id is
    treated like any other id. Items with a null id still match but are omitted from ``item_ids``.
    """
    texts = documents.select(struct("doc_id", xxhash64("text")).alias("key"), "text")
    items = benchmark.select(
        col("item_id").alias("key"), "text", _words().alias("words")
    )
    with scratch_scope(documents.sparkSession) as keep:
        items = store(
            items.withColumn("width", least(size("words"), lit(window_words)))
        )
        width_rows = items.filter("width > 0").select("width").distinct().collect()
        widths = sorted(row.width for row in width_rows) or [window_words]

        probes = [
            _probe_fingerprints(texts, items.filter(col("width") == width), width)
            for width in widths
        ]
        doc_hits = store(
            reduce(DataFrame.union, probes)
            .groupBy("key", "n_words")
            .agg(collect_set("hit").alias("hits"))
        )
        phrases = store(_extract_item_phrases(items))
        candidates = store(doc_hits.filter("size(hits) > 0").select("key", "hits"))
        windows = _expand_hits_to_windows(
            lookup_join(texts, broadcast_if_small(candidates), "key", "inner")
        )
        matches = store(
            lookup_join(
                windows, phrases.select("phrase").distinct(), "phrase", "left_semi"
            )
        )

        summary = lookup_join(
            lookup_join(doc_hits, _merge_overlapping_windows(matches), "key"),
            _aggregate_item_ids(matches, phrases),
            "key",
        )
        columns = [
            "key.doc_id",
            col("n_words").cast("long"),
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        ]
        return keep(store(summary.select(*columns)))


def _words() -> Column:
    return split_words("text", _SEPARATOR_PATTERN)


def _casefold_words() -> Column:
    """Split ``text`` into words after Unicode lowercasing.

    This is cheaper than ASCII-only lowercasing and only adds false positives, which verification
    removes. The lowercase form of sigma depends on context, so both forms are normalized to one.
    """
    return split_words(replace(lower("text"), lit("ς"), lit("σ")), _SEPARATOR_PATTERN)


def _grams_per_window(width: int) -> int:
    return width // 2 + 1


def compute_fingerprints(texts: DataFrame, width: int) -> DataFrame:
    """Winnow the ``words`` of each ``key`` and return each ``fingerprint`` with its first window.

    A row represents the window at ``start`` and any following windows that select the same k-gram.
    Every text has a row at position 0 that carries ``n_words``; its fingerprint is null if the
    text is shorter than one window.
    """
    num_grams = _grams_per_window(width)
    offsets = range(-1, num_grams)
    outgoing, *overlap, incoming = (
        get("grams", col("start") + offset) for offset in offsets
    )
    overlap_min = reduce(least, overlap, lit(2**63 - 1))
    last_start = col("n_words") - width
    fingerprint = when(last_start >= 0, least(overlap_min, incoming)).alias(
        "fingerprint"
    )
    return (
        _hash_kgrams(texts, width - num_grams + 1)
        .withColumn("start", explode(sequence(lit(0), greatest(last_start, lit(0)))))
        .filter((col("start") == 0) | (least(outgoing, incoming) <= overlap_min))
        .select("key", "n_words", "start", fingerprint)
    )


def _hash_kgrams(texts: DataFrame, k: int) -> DataFrame:
    """Hash every k-gram by repeatedly combining the hashes of two shorter n-grams.

    The hashes are computed before the loop over the windows, whose generated code would otherwise
    be too large for the JVM to compile.
    """
    df = texts.select(
        "key", transform("words", lambda word: xxhash64(word)).alias("grams")
    )
    df = df.withColumn("n_words", size("grams"))
    gram_size = 1
    while gram_size < k:
        step = min(gram_size, k - gram_size)
        shifted = F.slice("grams", step + 1, size("grams"))
        df = df.withColumn(
            "grams", zip_with("grams", shifted, lambda a, b: xxhash64(a, b))
        )
        gram_size += step
    return df


def _probe_fingerprints(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Return each ``hit`` on a benchmark fingerprint, keeping at least one row per document."""
    doc_fingerprints, item_fingerprints = (
        compute_fingerprints(df.withColumn("words", _casefold_words()), width)
        for df in (texts, items)
    )
    lookup_df = store(item_fingerprints.select("fingerprint").distinct())
    last_start = least(
        col("start") + _grams_per_window(width) - 1, col("n_words") - width
    )
    hit = struct(
        col("start").alias("first"), last_start.alias("last"), lit(width).alias("width")
    )
    return (
        lookup_join(
            doc_fingerprints, lookup_df.withColumn("known", lit(True)), "fingerprint"
        )
        .filter("known OR start = 0")
        .select("key", "n_words", when(col("known"), hit).alias("hit"))
    )


def _window_phrase() -> Column:
    words = F.slice("words", col("start") + 1, col("width"))
    return ascii_lower(array_join(words, " ")).alias("phrase")


def _extract_item_phrases(items: DataFrame) -> DataFrame:
    starts = sequence(lit(0), size("words") - col("width"))
    windows = items.filter("width > 0").withColumn("start", explode(starts))
    return windows.select(_window_phrase(), col("key").alias("item_id")).distinct()


def _expand_hits_to_windows(candidates: DataFrame) -> DataFrame:
    """Explode each fingerprint hit into one row per window that it covers."""
    return (
        candidates.select("key", "hits", _words().alias("words"))
        .select("key", "words", inline("hits"))
        .withColumn("start", explode(sequence("first", "last")))
        .select(
            "key", "start", (col("start") + col("width")).alias("end"), _window_phrase()
        )
    )


def _merge_overlapping_windows(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def _aggregate_item_ids(matches: DataFrame, phrases: DataFrame) -> DataFrame:
    matched_items = lookup_join(
        matches.select("key", "phrase").distinct(), phrases, "phrase", "inner"
    )
    return matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
