"""Build connected components of verified near duplicates from locality-sensitive hash buckets.

Any two members of a bucket that meet the similarity threshold end up in the same component,
without enumerating all pairs in the bucket:

1. Compare each member with the bucket's most central member. This resolves most buckets.
2. In small buckets that still span several components, compare each member outside the largest
   component with the members of the other components.
3. In large buckets, apply an exact prefix filter (Xiao et al., "Efficient Similarity Joins for
   Near Duplicate Detection", 2008): a member outside the largest component is compared only with
   those that share one of its rarest shingles, and only if enough shingles remain to meet the
   threshold.

All steps are aggregations and equi-joins, so one bucket can be spread over many tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from parcelake.llm.tables import broadcast_if_small, with_columns_no_inline, store
from parcelake.llm.union_find import find_roots
from parcelake.operators.joins import lookup_join
from parcelake.session import fixed_partitions

# Performance tuning only; these values do not affect the results.
MAX_SMALL_BUCKET_SIZE = 16
_GROUP_SAMPLE_SIZE = 16
_SLICE_ROWS = 1 << 16
_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the Jaccard index of their distinct ``shingles`` reaches ``percent``.

    ``screen`` optionally prefilters candidate pairs (``left``, ``right``) before joining the texts.
    """

    percent: int
    shingles: Callable[[Column], Column]
    screen: Callable[[DataFrame], DataFrame] | None = None

    def allows(self, overlap: Column, size_sum: Column) -> Column:
        return (100 + self.percent) * overlap.cast(
            "long"
        ) >= self.percent * size_sum.cast("long")


def filter_shared_buckets(bands: DataFrame) -> DataFrame:
    """Keep the rows that share their ``bucket`` with another, adding its size as ``crowd``."""
    bucket_sizes = store(
        bands.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return get_bucket_members(bands, bucket_sizes)


def get_bucket_members(bands: DataFrame, bucket_sizes: DataFrame) -> DataFrame:
    """Inner join ``bands`` to the materialized ``bucket_sizes`` on ``bucket``, adding ``crowd``."""
    # One narrow row per bucket partitions evenly, and a hash join avoids sorting all the bands.
    return store(
        lookup_join(
            bands, broadcast_if_small(bucket_sizes, "shuffle_hash"), "bucket", "inner"
        )
    )


def count_shared_buckets_by_sort(
    bands: DataFrame, sample: DataFrame, downsample_factor: int
) -> DataFrame:
    """Return each ``bucket`` with multiple rows in ``bands``, and its exact size as ``crowd``.

    When nearly all buckets are singletons, grouping by bucket shuffles one row for each. Instead,
    bucket hashes are shuffled in arrays, one per hash slice, which are sorted to find duplicates.

    ``sample`` holds about ``1 / downsample_factor`` of the rows and does not affect the result. It
    is used to size the slices and detect hot buckets, which are counted separately to avoid
    oversized arrays.
    """
    sample_counts = store(sample.groupBy("bucket").count())
    hot_buckets = store(
        sample_counts.filter("count > 1").select("bucket", col("bucket").alias("large"))
    )
    num_slices = (
        sample_counts.agg(F.sum("count")).first()[0] or 0
    ) * downsample_factor // _SLICE_ROWS + 1
    duplicates = (
        lookup_join(bands.select("bucket"), broadcast_if_small(hot_buckets), "bucket")
        .withColumn("listed", when(isnull("large"), col("bucket")))
        .groupBy(pmod("bucket", lit(num_slices)), "large")
        .agg(
            count("large").alias("rows"),
            sort_array(collect_list("listed")).alias("sorted"),
        )
        .select("*", posexplode_outer("sorted").alias("at", "small"))
        .filter("rows > 1 OR small = get(sorted, at - 1)")
    )
    bucket_sizes = duplicates.groupBy(coalesce("large", "small").alias("bucket")).agg(
        greatest(F.max("rows"), count("*") + 1).alias("crowd")
    )
    # Tasks hold their arrays in memory, so limit the input per task on both sides of the shuffle.
    num_partitions = num_slices // _SLICES_PER_TASK + 1
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(_SLICE_ROWS),
        # Without whole-stage codegen, each array would be copied once per element.
        "spark.sql.codegen.wholeStage": "true",
    }
    return store(bucket_sizes, conf_overrides)


def link_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest id in its connected component.

    ``members`` (``bucket``, ``crowd``, ``id``) comes from ``filter_shared_buckets``, and ``texts``
    (``id``, ``text``) holds the members' texts.
    """
    center_pairs = store(_pair_with_bucket_centers(members))
    roots = find_roots(_verify_pairs(center_pairs, texts, similarity))

    member_roots = lookup_join(members, roots, "id").withColumn(
        "root", coalesce("root", "id")
    )
    unresolved = store(
        _filter_multi_component_buckets(member_roots.filter("crowd > 2"))
    )
    if unresolved.isEmpty():
        return roots
    pairs = _pair_across_components(
        unresolved.filter(col("crowd") <= MAX_SMALL_BUCKET_SIZE)
    )
    large_bucket_members = unresolved.filter(col("crowd") > MAX_SMALL_BUCKET_SIZE)
    if not large_bucket_members.isEmpty():
        pairs = pairs.union(
            _pair_by_prefix_filter(large_bucket_members, texts, similarity)
        )
    new_edges = store(_verify_pairs(pairs.subtract(center_pairs), texts, similarity))
    return roots if new_edges.isEmpty() else find_roots(roots.union(new_edges))


def with_pair_values(
    pairs: DataFrame, values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``left_value`` and ``right_value`` from a two-column (id, value) lookup table."""
    for side in ("left", "right"):
        pairs = lookup_join(pairs, values.toDF(side, f"{side}_value"), side, how)
    return pairs


def _to_canonical_pairs(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    return df.select(
        least(col_a, col_b).alias("left"), greatest(col_a, col_b).alias("right")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = pairs.repartition(fixed_partitions(pairs.sparkSession), "left", "right")
    if similarity.screen:
        pairs = similarity.screen(pairs)
    shingle_sets = with_pair_values(pairs, texts).select(
        "left",
        "right",
        similarity.shingles(col("left_value")).alias("ours"),
        similarity.shingles(col("right_value")).alias("theirs"),
    )
    # Derive the overlap from the union, which builds one hash set; an intersection builds two.
    size_sum = F.size("ours") + F.size("theirs")
    is_similar = similarity.allows(
        size_sum - F.size(array_union("ours", "theirs")), size_sum
    )
    # The set operations use codegen in a projection, but not inside ``with_columns_no_inline``.
    flagged_pairs = shingle_sets.select("left", "right", is_similar.alias("similar"))
    return (
        with_columns_no_inline(flagged_pairs, similar=col("similar"))
        .filter("similar")
        .drop("similar")
    )


def _pair_with_bucket_centers(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's center, the member with the largest total bucket size.

    A text with many bucket collisions is the most likely to be similar to the other members.
    Buckets of size two yield the same pair with either center, so they skip the joins.
    """
    size_two_buckets = members.filter("crowd = 2").groupBy("bucket")
    size_two_buckets = size_two_buckets.agg(
        F.max("id").alias("id"), F.min("id").alias("centre")
    )
    centrality = members.groupBy("id").agg(F.sum("crowd").alias("reach"))
    remaining_members = members.filter("crowd > 2").select("bucket", "id")
    centers = (
        lookup_join(remaining_members, centrality, "id", "inner")
        .groupBy("bucket")
        .agg(F.min(struct(-col("reach"), "id"))["id"].alias("centre"))
    )
    pairs = lookup_join(remaining_members, centers, "bucket", "inner").unionByName(
        size_two_buckets
    )
    return _to_canonical_pairs(pairs.filter("id != centre"), "id", "centre").distinct()


def _filter_multi_component_buckets(entries: DataFrame) -> DataFrame:
    """Keep rows in multi-component buckets, adding the largest component's root as ``leader``."""
    largest_components = (
        entries.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("leader"),
            count("*").alias("roots"),
        )
        .filter("roots > 1")
        .drop("roots")
    )
    return lookup_join(entries, largest_components, "bucket", "inner")


def _pair_across_components(
    entries: DataFrame,
    probe_filter: Column | None = None,
    pair_filter: Column | None = None,
) -> DataFrame:
    """Pair the entries outside a bucket's largest component with those of other components."""
    probes = entries.filter("root != leader")
    candidates = entries.select(
        "bucket", struct(*entries.drop("bucket").columns).alias("other")
    )
    pairs = lookup_join(
        probes if probe_filter is None else probes.filter(probe_filter),
        candidates,
        "bucket",
        "inner",
    )
    pairs = pairs.filter("other.root = leader OR other.root < root")
    return _to_canonical_pairs(
        pairs if pair_filter is None else pairs.filter(pair_filter), "id", "other.id"
    )


def _pair_by_prefix_filter(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate candidate pairs for the members of large buckets using a prefix filter.

    Buckets with the same ``leader`` overlap heavily, so are searched as one group (``family``).
    """
    group_members = members.select(
        xxhash64("leader").alias("family"), "id", "root"
    ).distinct()
    group_members = group_members.repartition(
        fixed_partitions(texts.sparkSession), "id"
    )
    shingle_sets = _find_rare_shingles(
        store(lookup_join(group_members, texts, "id", "inner")), similarity
    )
    prefix_index = store(_build_prefix_index(shingle_sets, similarity))
    min_sizes = prefix_index.groupBy("bucket").agg(F.min("size").alias("smallest"))
    size = col("size")
    remaining = col("remaining")
    return _pair_across_components(
        store(
            lookup_join(
                _filter_multi_component_buckets(prefix_index),
                min_sizes,
                "bucket",
                "inner",
            )
        ),
        similarity.allows(remaining, size + col("smallest")),
        similarity.allows(
            least(remaining, "other.remaining"), size + col("other.size")
        ),
    )


def _find_rare_shingles(
    group_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each member's shingle count (``size``) and its shingles that are ``rare`` in its group.

    A shingle is common if it occurs in more than half of a small sample of the group. The prefix
    filter is exact for any sample; a good one just keeps ubiquitous shingles out of the shuffles.
    """

    def with_group_size(df: DataFrame, output_col: str) -> DataFrame:
        return lookup_join(
            df,
            df.groupBy("family").agg(count("*").alias(output_col)),
            "family",
            "inner",
        )

    shingles = similarity.shingles(col("text"))
    is_sampled = pmod(xxhash64("id"), col("members")) < _GROUP_SAMPLE_SIZE
    common_shingles = (
        with_group_size(
            store(with_group_size(group_members, "members").filter(is_sampled)),
            "witnesses",
        )
        .select("family", "witnesses", explode_outer(shingles).alias("shingle"))
        .groupBy("family", "witnesses", "shingle")
        .count()
        .filter("2 * count > witnesses")
        .groupBy("family")
        .agg(collect_list("shingle").alias("common"))
    )
    shingle_sets = with_columns_no_inline(
        lookup_join(group_members, store(common_shingles), "family"), shingles=shingles
    )
    rare_shingles = coalesce(array_except("shingles", "common"), "shingles")
    return store(
        shingle_sets.select(
            "family",
            "id",
            "root",
            F.size("shingles").alias("size"),
            rare_shingles.alias("rare"),
        )
    )


def _build_prefix_index(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each member by the shingles that could be the rarest it shares with a similar member.

    With shingles ordered rarest first, ``remaining`` counts them from the indexed one onward and is
    an upper bound on the overlap. Common shingles sort last and share a single entry. Shingles
    unique to one member are not indexed.
    """
    member_cols = [
        "family",
        "id",
        "root",
        "size",
        (col("size") - F.size("rare")).alias("remaining"),
    ]
    postings = shingle_sets.select(*member_cols, explode("rare").alias("shingle"))
    postings = postings.withColumn("bucket", xxhash64("family", "shingle")).drop(
        "shingle"
    )
    shared_postings = lookup_join(
        postings,
        postings.groupBy("bucket").count().filter("count > 1"),
        "bucket",
        "inner",
    )
    frequency_window = Window.partitionBy("family", "id").orderBy(
        desc("count"), "bucket"
    )
    entries = shared_postings.withColumn(
        "remaining", col("remaining") + count("*").over(frequency_window)
    ).unionByName(
        shingle_sets.select(*member_cols, col("family").alias("bucket")),
        allowMissingColumns=True,
    )
    in_prefix = col("remaining") * 100 >= col("size").cast("long") * similarity.percent
    return entries.filter(in_prefix).select("bucket", "id", "root", "size", "remaining")
