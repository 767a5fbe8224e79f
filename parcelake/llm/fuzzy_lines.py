"""Remove exact and near-duplicate lines across a corpus using MinHash LSH.

Implemented entirely with built-in Spark functions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_count,
    bit_or,
    bitwise_not,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    crc32,
    encode,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import IntegralType

from parcelake.llm.linking import (
    SimilarityConfig,
    count_shared_buckets_by_sort,
    link_members,
    get_bucket_members,
    with_pair_values,
)
from parcelake.llm.tables import (
    broadcast_if_small,
    with_columns_no_inline,
    frugal,
    store,
)
from parcelake.llm.text import let
from parcelake.operators.joins import lookup_join
from parcelake.scratch import scratch_scope

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_UTF32_BYTES = 4
_SAMPLES_PER_SLOT = 4
_VALUE_BITS = 40
_CHOICE_BITS = 12
_EMPTY_SLOT = 2**63 - 1

# About 1 in 55 slots is empty by chance. A much higher rate indicates duplicate shingles in a line.
_SLOTS_PER_GAP = 15

# Performance tuning only; these do not affect the results.
_BLOCK_ITEMS = 8  # Must be a power of two.
_PARTITIONS_PER_TASK = 8
_SAMPLE_ONE_IN = 256
_BITMAP_WORDS = 32
_BITMAP_BUCKET_THRESHOLD = 4

# Buckets and lines have high cardinality, so Parquet would build a dictionary only to discard it.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class LineMatchConfig:
    """Match lines at ``percent`` Jaccard similarity over shingles of ``shingle_chars`` characters.

    With 12 bands of 5 rows, LSH recall is 99% at 80% similarity and 99.998% at 90% similarity.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 12
    rows: int = 5

    def shingles(
        self, line: Column, hash_fn: Callable[[Column], Column] = xxhash64
    ) -> Column:
        """Return distinct shingle hashes (64-bit by default). A too-short line is one shingle."""

        def hash_shingles(encoded: Column) -> Column:
            starts = self.starts(encoded, _UTF32_BYTES)
            return transform(
                starts,
                lambda start: hash_fn(self.shingle(encoded, _UTF32_BYTES, start)),
            )

        return array_distinct(let(encode(line, "UTF-32"), hash_shingles))

    def count(self, n_chars: Column) -> Column:
        """Return the shingle count for a line of ``n_chars`` characters, including duplicates."""
        return greatest(n_chars - self.shingle_chars + 1, lit(1))

    def starts(self, encoded: Column, char_bytes: int) -> Column:
        """Return each shingle's start byte. A fixed-width encoding avoids scanning the line."""
        last_start = greatest(
            length(encoded) - self.shingle_chars * char_bytes + 1, lit(1)
        )
        return sequence(lit(1), last_start, lit(char_bytes))

    def shingle(self, encoded: Column, char_bytes: int, start: Column) -> Column:
        return substring(encoded, start, self.shingle_chars * char_bytes)


def drop_repeated_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Keep the first line, by ``doc_id`` and position, of each connected component of matches.

    Returns every row with its rebuilt ``text``, original ``n_lines`` and ``n_removed``. Lines are
    split on line feeds and trimmed for comparison. Blank lines are retained but not counted. Null
    texts stay null, and rows with a null id keep their text. Rows that share an id are treated as
    copies of one document and have the same lines removed.
    """
    texts = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    with scratch_scope(documents.sparkSession) as keep, frugal(
        texts.sparkSession, _NO_DICTIONARY_OPTIONS
    ):
        retained_lines = keep(store(_find_retained_lines(texts, matching)))
    return _rebuild_texts(
        lookup_join(
            documents.drop("_kept"), broadcast_if_small(retained_lines), "doc_id"
        )
    )


def _is_non_blank(line: Column) -> Column:
    return octet_length(ltrim(line, lit(_WHITESPACE_CHARS))) > 0


def _trim_line(line: Column) -> Column:
    """Trim whitespace. Right-trimming scans the whole line, so it is only applied when needed."""
    has_trailing_space = reduce(or_, map(line.endswith, _WHITESPACE_CHARS))
    return when(has_trailing_space, btrim(line, lit(_WHITESPACE_CHARS))).otherwise(
        ltrim(line, lit(_WHITESPACE_CHARS))
    )


def _materialize_small_partitions(df: DataFrame) -> DataFrame:
    """Materialize ``df`` using small shuffle partitions.

    A partition has one group per line and band, and Spark's fast hash map is limited to one memory
    page. Each task processes several partitions sequentially to avoid producing small files.
    """
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            _PARTITIONS_PER_TASK * n_tasks
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
        "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
    }
    return store(df.coalesce(n_tasks), spark_conf)


def _find_retained_lines(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each ``doc_id`` with the numbers of its retained non-blank lines in ``_kept``."""
    initial_signatures = _materialize_small_partitions(
        _minhash_all_shingles(_deduplicate_exact_lines(_lines(texts)), matching)
    )
    sparse_lines = _deduplicate_exact_lines(
        _lookup_lines(texts, initial_signatures.filter("sparse"))
    )
    recomputed_signatures = _materialize_small_partitions(
        _minhash_distinct_shingles(sparse_lines, matching)
    )
    signatures = initial_signatures.filter("NOT sparse").union(recomputed_signatures)
    buckets = array(*(f"bucket_{band}" for band in range(matching.bands)))
    bands = signatures.select("doc_id", "line_no", explode(buckets).alias("bucket"))
    bands = bands.filter("bucket IS NOT NULL")
    sample = bands.filter(xxhash64("doc_id", "line_no") % _SAMPLE_ONE_IN == 0)
    members = get_bucket_members(
        bands, count_shared_buckets_by_sort(bands, sample, _SAMPLE_ONE_IN)
    )

    candidates = store(
        members.groupBy("doc_id", "line_no").agg(F.max("crowd").alias("crowd"))
    )
    line_id, line_key_cols = _build_line_id_codec(candidates)
    lines = store(
        _lookup_lines(texts, candidates).select(line_id, col("line").alias("text"))
    )
    # The lookup only returns duplicates when input rows share a ``doc_id``.
    if lines.count() > candidates.count():
        lines = store(lines.distinct())
    members = members.select("bucket", "crowd", line_id)
    # A bitmap costs as much as a shingle set, so only build one for lines with several candidates.
    bitmap_ids = store(
        candidates.filter(col("crowd") >= _BITMAP_BUCKET_THRESHOLD).select(line_id)
    )
    bitmap_lines = lookup_join(lines, broadcast_if_small(bitmap_ids), "id", "left_semi")
    prefilter = partial(
        _filter_pairs_by_bitmap,
        _materialize_small_partitions(_build_shingle_bitmaps(bitmap_lines, matching)),
        matching,
    )
    duplicates = link_members(
        members, lines, SimilarityConfig(matching.percent, matching.shingles, prefilter)
    )

    duplicates = duplicates.select(*line_key_cols).withColumnRenamed(
        "line_no", "repeat_no"
    )
    line_numbers = initial_signatures.select("doc_id", "line_no").unionByName(
        duplicates, allowMissingColumns=True
    )
    retained = array_except(collect_list("line_no"), collect_list("repeat_no"))
    # A document's lines are spread across tasks, so map-side partial aggregation would not help.
    return (
        line_numbers.repartition("doc_id")
        .groupBy("doc_id")
        .agg(retained.alias("_kept"))
    )


def _build_line_id_codec(line_keys: DataFrame) -> tuple[Column, list[Column]]:
    """Return expressions to encode (``doc_id``, ``line_no``) as an order-preserving ``id`` and back.

    Both are packed into one long when they fit, since Spark joins and aggregates structs slowly.
    """
    if isinstance(line_keys.schema["doc_id"].dataType, IntegralType):
        bounds = line_keys.agg(
            F.min("doc_id"), F.max("doc_id"), F.max("line_no")
        ).first()
        *doc_bits, line_bits = ((bound or 0).bit_length() for bound in bounds)
        if max(doc_bits) + line_bits < 64:
            packed = shiftleft(col("doc_id").cast("long"), line_bits) + col("line_no")
            return packed.alias("id"), [
                shiftright("id", line_bits).alias("doc_id"),
                col("id").bitwiseAND(2**line_bits - 1).cast("int").alias("line_no"),
            ]
    return struct("doc_id", "line_no").alias("id"), [
        col("id.doc_id"),
        col("id.line_no"),
    ]


def _build_shingle_bitmaps(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Build a bitmap for each ``id`` by hashing every shingle of its ``text`` to one bit.

    The struct holds the bitmap ``words``, the number of set bits (``on``) and an upper bound on the
    number of shingles lost to bit collisions (``hidden``).
    """
    encoded = col("wide")
    shingles = (
        lines.repartition("id")
        .select(
            "id",
            xxhash64("text").alias("digest"),
            encode("text", "UTF-32").alias("wide"),
        )
        .withColumn("starts", matching.starts(encoded, _UTF32_BYTES))
        .withColumn("size", size("starts"))
        .withColumn("start", explode_outer("starts"))
        .withColumn(
            "hash", xxhash64(matching.shingle(encoded, _UTF32_BYTES, col("start")))
        )
        .withColumn("word_no", shiftrightunsigned("hash", 6) % _BITMAP_WORDS)
    )
    group_keys = ["id", "digest", "size"]
    words = shingles.groupBy(*group_keys, "word_no").agg(
        expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("word")
    )
    ordered_words = (
        bit_or(when(col("word_no") == word_no, col("word")).otherwise(0))
        for word_no in range(_BITMAP_WORDS)
    )
    popcount = F.sum(bit_count("word"))
    bitmap = struct(
        array(*ordered_words).alias("words"),
        popcount.alias("on"),
        (col("size") - popcount).alias("hidden"),
    )
    return words.groupBy(*group_keys).agg(bitmap.alias("bitmap")).select("id", "bitmap")


def _filter_pairs_by_bitmap(
    bitmaps: DataFrame, matching: LineMatchConfig, pairs: DataFrame
) -> DataFrame:
    """Prune candidate pairs whose bitmaps rule out a match, with no false negatives.

    A bit set for only one line implies a shingle that the other lacks (Sandes et al., "Bitmap
    Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations", 2020). The upper bound
    assumes all other shingles of one line are shared. Pairs with a missing bitmap are retained.
    """
    left = col("left_value")
    right = col("right_value")
    common_bit_counts = zip_with(
        left.words, right.words, lambda x, y: bit_count(x.bitwiseAND(y))
    )
    max_overlap = col("common") + least(left.hidden, right.hidden)
    union_size = max_overlap + left.on + right.on - 2 * col("common")
    return (
        with_pair_values(pairs, bitmaps, "left")
        .withColumn(
            "common",
            _prevent_inlining(
                aggregate(common_bit_counts, lit(0), lambda acc, n: acc + n)
            ),
        )
        .filter(isnull("common") | (100 * max_overlap >= matching.percent * union_size))
        .select("left", "right")
    )


def _lines(texts: DataFrame) -> DataFrame:
    return (
        texts.select("doc_id", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(_is_non_blank(col("line")))
        .withColumn("line", _trim_line(col("line")))
    )


def _lookup_lines(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    line_nos_by_doc = line_keys.select("doc_id", "line_no").distinct().groupBy("doc_id")
    line_nos_by_doc = store(
        line_nos_by_doc.agg(collect_list("line_no").alias("line_nos"))
    )
    return (
        lookup_join(texts, broadcast_if_small(line_nos_by_doc), "doc_id", "inner")
        .select("doc_id", "line_nos", split("text", "\n").alias("lines"))
        .withColumn("line_no", explode("line_nos"))
        .select("doc_id", "line_no", _trim_line(get("lines", "line_no")).alias("line"))
    )


def _deduplicate_exact_lines(lines: DataFrame) -> DataFrame:
    """Keep each line's first occurrence, grouping by a 128-bit hash with map-side aggregation."""
    return (
        lines.groupBy(
            xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
        )
        .agg(F.min(struct("doc_id", "line_no", "line")).alias("first"))
        .select("high", "low", "first.*")
    )


def _minhash_all_shingles(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """MinHash lines assuming unique shingles, which builds no sets and allows whole-stage codegen."""
    encoded = col("wide")

    def compute_checksum(index: Column) -> Column:
        start = shiftleft(index, _UTF32_BYTES.bit_length() - 1).bitwiseOR(1)
        return crc32(matching.shingle(encoded, _UTF32_BYTES, start))

    return _compute_lsh_buckets(
        lines.withColumn("wide", coalesce(encode("line", "UTF-32"), lit(b""))),
        matching.count((length(encoded) / _UTF32_BYTES).cast("int")),
        compute_checksum,
        matching,
    )


def _minhash_distinct_shingles(
    lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """MinHash each line's distinct shingles, so that even repetitive lines fill their slots."""
    lines = lines.withColumn("items", matching.shingles(col("line"), crc32))
    return _compute_lsh_buckets(lines, size("items"), partial(get, "items"), matching)


def _compute_lsh_buckets(
    lines: DataFrame,
    n_shingles: Column,
    shingle_at: Callable[[Column], Column],
    matching: LineMatchConfig,
) -> DataFrame:
    """Compute an LSH ``bucket_<band>`` column for each band of every line's MinHash signature.

    Each shingle is hashed to one signature slot, which keeps its minimum. Short lines are hashed
    for several rounds to leave few slots empty, with earlier rounds taking precedence (Dahlgaard et
    al., "Fast Similarity Sketching", 2017). Every shingle is hashed, but only the lowest values,
    a few per slot, are aggregated. ``n_shingles`` therefore affects which slots are empty, never
    the value of a filled slot. Signatures with too many empty slots are flagged ``sparse``. The
    lines are already partitioned by their hash, so the shingles are never shuffled.

    ``shingle_at`` returns the 32-bit checksum of the shingle at a zero-based index. Checksums are
    cheap and sufficient for candidate generation; candidates are verified with 64-bit hashes.
    """
    n_slots = matching.bands * matching.rows
    rows = range(matching.rows)
    minima = [col(f"minimum_{row}") for row in rows]

    def densify_slot(row: int) -> Column:
        """Return the row's minimum, falling back to another row's only if the slot is empty."""
        return reduce(
            least, (minima[other].bitwiseOR((row ^ other) << 56) for other in rows)
        )

    filled_bits = (
        shiftleft((minima[row] < _EMPTY_SLOT).cast("long"), row) for row in rows
    )
    bands = _aggregate_slot_minima(
        _sample_shingle_hashes(lines, n_shingles, shingle_at, n_slots), matching
    ).withColumns(
        {
            "filled": bit_count(
                reduce(lambda acc, bit: acc.bitwiseOR(bit), filled_bits)
            ),
            "bucket": xxhash64("band", *map(densify_slot, rows)),
        }
    )
    buckets = [
        F.max(when(col("band") == band, col("bucket"))).alias(f"bucket_{band}")
        for band in range(matching.bands)
    ]
    is_sparse = (n_slots - F.sum("filled")) * _SLOTS_PER_GAP > n_slots
    signatures = bands.groupBy("high", "low", "doc_id", "line_no").agg(
        is_sparse.alias("sparse"), *buckets
    )
    return signatures.drop("high", "low")


def _sample_shingle_hashes(
    lines: DataFrame,
    n_shingles: Column,
    shingle_at: Callable[[Column], Column],
    n_slots: int,
) -> DataFrame:
    """Return a ``hash`` and ``value`` row per shingle and round, filtered by the sampling limit.

    Shingles are hashed in blocks so the CPU can process several in parallel. A line's last block
    is padded with its last shingle, which does not affect the minima.
    """
    limit = (_SAMPLES_PER_SLOT * n_slots / n_shingles * 2**_VALUE_BITS).cast("long") - 1
    block_cols = {
        f"shingle_{offset}": _prevent_inlining(
            shingle_at(least(col("first").bitwiseOR(offset), "last"))
        )
        for offset in range(_BLOCK_ITEMS)
    }
    hashes = (
        xxhash64(shiftleft("throw", 32).bitwiseOR(col(name))) for name in block_cols
    )
    hash_prefix = shiftrightunsigned("hash", 64 - _VALUE_BITS)
    return (
        lines.withColumns(
            {
                "last": _prevent_inlining(n_shingles - 1),
                "limit": _prevent_inlining(zeroifnull(limit)),
            }
        )
        .withColumn("throws", sequence(lit(0), shiftright("limit", _VALUE_BITS)))
        .withColumn("first", explode(sequence(lit(0), "last", lit(_BLOCK_ITEMS))))
        .withColumns(block_cols)
        # With an inner explode, Catalyst would recompute the array to check that it is non-empty.
        .withColumn("throw", explode_outer("throws"))
        .withColumn("throw", zeroifnull("throw"))
        .select("*", posexplode(array(*hashes)).alias("at", "hash"))
        .withColumn("value", shiftleft("throw", _VALUE_BITS).bitwiseOR(hash_prefix))
        # Always keep the first hash of the first round, so that every line has a signature.
        .filter("value <= limit OR (first = 0 AND at = 0 AND throw = 0)")
    )


def _aggregate_slot_minima(samples: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Compute each slot's minimum, or ``_EMPTY_SLOT``, as ``minimum_<row>`` per line and ``band``.

    This runs for every sampled hash, so it uses bitwise operations. Arithmetic would add overflow
    checks, and ``when`` would cause branch mispredictions.
    """
    choice_mask = 2**_CHOICE_BITS - 1
    band = col("hash").bitwiseAND(choice_mask) % matching.bands
    target_row = (
        shiftright("hash", _CHOICE_BITS).bitwiseAND(choice_mask) % matching.rows
    )
    other_rows_mask = bitwise_not(
        call_function("shiftleft", lit(1).cast("long"), target_row)
    )
    # Each grouping key must be hashed and compared, so pack the line number and band into one.
    line_band = shiftleft(col("line_no").cast("long"), _CHOICE_BITS).bitwiseOR(band)

    def aggregate_minimum(row: int) -> Column:
        empty_if_other = shiftright(shiftleft("other_rows", 63 - row), 63).bitwiseAND(
            _EMPTY_SLOT
        )
        return F.min(col("value").bitwiseOR(empty_if_other)).alias(f"minimum_{row}")

    return (
        samples.withColumns({"line_band": line_band, "other_rows": other_rows_mask})
        .groupBy("high", "low", "doc_id", "line_band")
        .agg(*map(aggregate_minimum, range(matching.rows)))
        .withColumn("line_no", shiftright("line_band", _CHOICE_BITS).cast("int"))
        .withColumn("band", col("line_band").bitwiseAND(choice_mask))
    )


def _prevent_inlining(value: Column) -> Column:
    """Return the same integer in a form that Catalyst will not recompute in a downstream filter."""
    return value.bitwiseOR(spark_partition_id().bitwiseAND(0))


def _rebuild_texts(documents: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines whose numbers are in ``_kept``."""
    lines = col("_lines")
    line_numbers = sequence(lit(0), size(lines) - 1)
    non_blank = F.filter(line_numbers, lambda line_no: _is_non_blank(lines[line_no]))
    retained = when(col("doc_id").isNull(), line_numbers).otherwise(
        coalesce("_kept", array())
    )
    df = with_columns_no_inline(documents, _lines=split("text", "\n"))
    df = df.withColumn("_filled", non_blank)
    df = df.withColumn("_removed", array_except("_filled", retained))
    output_lines = transform(
        array_except(line_numbers, "_removed"), lambda line_no: lines[line_no]
    )
    rebuilt_text = array_join(output_lines, "\n")
    return df.withColumns(
        {
            "text": when(array_size("_removed") > 0, rebuilt_text).otherwise(
                col("text")
            ),
            "n_lines": zeroifnull(array_size("_filled")).cast("long"),
            "n_removed": zeroifnull(array_size("_removed")).cast("long"),
        }
    ).drop("_kept", "_lines", "_filled", "_removed")
