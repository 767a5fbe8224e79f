"""URL filtering with per-host trees of path templates learned from labelled pages."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from parcelake.llm.tables import store
from parcelake.llm.text import ascii_lower, null_to_empty
from parcelake.operators.joins import lookup_join
from parcelake.scratch import scratch_scope

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Path segments that look like variables (numbers or hex ids), ignoring any file extension.
_PLACEHOLDER_PATTERNS = {
    "{n}": "(?<=/)[0-9]++(?![^/.])",
    "{id}": "(?<=/)(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{8,}+(?![^/.])",
}
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for building and scoring the template tree.

    A branch is significant if its share of bad pages differs from its siblings' by at least
    ``z_score`` standard errors. Significant branches are merged if their shares round to the same
    multiple of ``share_step``. The remaining siblings become ``*``, as does a single child with
    fewer than ``min_pages`` pages.

    Depth is unlimited for subtrees with both good and bad labelled pages. Other subtrees need no
    further splitting and collapse to ``**`` after ``spelled_depth`` levels.

    A template's purity is its share of bad pages, smoothed towards the host's share with a
    pseudocount of ``smoothing``. The host's share is in turn smoothed towards ``prior``. Templates
    with a purity of at least ``reject_at`` are blocked.
    """

    spelled_depth: int = 6
    min_pages: int = 3
    z_score: float = 3.0
    share_step: float = 0.1
    smoothing: float = 2.0
    prior: float = 0.5
    reject_at: float = 0.75


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Allow or block each row's ``url``, training on the ``bad`` label (null if unlabelled).

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule``, the ``verdict``, and the
    page's ``template`` with its ``purity``. A rule overrides both a page's label and its template's
    verdict. Ties between rules of equal length go to the first.

    A URL that is null or lacks ``://`` gets an empty host and path. A host without labels uses the
    prior as its purity. Duplicate rows are all counted and returned; ``page_id`` is only passed
    through.
    """
    url = null_to_empty("url")
    parsed = pages.select(
        "page_id",
        "bad",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("ruling", _match_longest_rule(rules))
    is_bad = coalesce(col("ruling.verdict") == "block", "bad")
    leaf = struct("host", _split_path(col("path")).alias("segments"))
    parsed = store(parsed.withColumns({"bad": is_bad, "leaf": leaf}))
    with scratch_scope(pages.sparkSession) as keep:
        templates = keep(
            store(_with_purity(_build_template_tree(parsed, config), config))
        )
    template_verdict = when(col("purity") >= config.reject_at, "block").otherwise(
        "allow"
    )
    verdict = coalesce("ruling.verdict", template_verdict).alias("verdict")
    return lookup_join(parsed, templates, "leaf").select(
        "page_id", "host", "path", "ruling.rule", verdict, "template", "purity"
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _split_path(path: Column) -> Column:
    for placeholder, pattern in _PLACEHOLDER_PATTERNS.items():
        path = regexp_replace(path, pattern, placeholder)
    return array_remove(split(path, "/"), "")


def _totals(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _build_template_tree(pages: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Assign a template to each distinct ``leaf``, building all hosts' trees level by level.

    Merged branches share a node, so their subtrees are merged too. A leaf is complete once it has
    no segments left in ``rest``.
    """
    leaves = store(
        pages.groupBy("leaf")
        .agg(count("*"), count("bad"), count_if("bad"), lit(""))
        .toDF("leaf", *_COUNT_COLUMNS, "template")
        .withColumn("rest", col("leaf.segments"))
    )
    levels = [leaves]
    while not (frontier := levels[-1].filter(size("rest") > 0)).isEmpty():
        if len(levels) > config.spelled_depth:
            frontier = store(_compress_paths(frontier, config))
        branch = struct(_parent_key().alias("parent"), get("rest", 0).alias("segment"))
        keyed = frontier.withColumn("branch", branch)
        branches = (
            keyed.filter("branch.segment IS NOT NULL").groupBy("branch").agg(*_totals())
        )
        named = lookup_join(keyed, _assign_node_names(branches, config), "branch")
        levels.append(store(_descend(named, col("name"), lit(1))))
    return reduce(DataFrame.union, levels).filter(size("rest") == 0).drop("rest")


def _parent_key() -> Column:
    return struct("leaf.host", "template")


def _descend(leaves: DataFrame, names: Column, n_segments: Column) -> DataFrame:
    """Append ``names`` to each template and drop the first ``n_segments`` from ``rest``."""
    template = concat_ws("/", "template", names).alias("template")
    rest = F.slice("rest", n_segments + 1, size("rest")).alias("rest")
    return leaves.select("leaf", *_COUNT_COLUMNS, template, rest)


def _compress_paths(leaves: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Collapse pure subtrees to ``**`` and consume the longest common prefix of mixed subtrees.

    The prefix is a chain of single-child nodes, so consuming it at once avoids a pass per segment.
    """
    keyed = leaves.withColumn("parent", _parent_key())
    first = F.min("rest").alias("first")
    last = F.max("rest").alias("last")
    mixed = keyed.groupBy("parent").agg(first, last, *_totals())
    mixed = mixed.filter("bad > 0 AND bad < labelled")
    segment_matches = zip_with(
        "first", "last", lambda left, right: left.eqNullSafe(right)
    )
    prefix_len = (
        array_position(array_append(segment_matches, False), False).cast("int") - 1
    )
    constants = when(col("pages") >= config.min_pages, F.slice("first", 1, prefix_len))
    prefix = constants.otherwise(array_repeat(lit("*"), prefix_len)).alias("stem")
    with_prefix = lookup_join(keyed, mixed.select("parent", prefix), "parent")
    names = coalesce("stem", array(lit("**")))
    return _descend(with_prefix, names, size(coalesce("stem", "rest")))


def _assign_node_names(branches: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Map each ``branch`` to its node ``name``: the literal segment, ``*`` or ``{first..last}``."""
    branches = branches.withColumn("parent", col("branch.parent"))
    with_totals = lookup_join(
        branches, branches.groupBy("parent").agg(*_totals("all_")), "parent", "inner"
    )

    labelled = col("labelled")
    bad = col("bad")
    all_labelled = col("all_labelled")
    base_rate = try_divide("all_bad", all_labelled)
    variance = (
        labelled
        * base_rate
        * (1 - base_rate)
        * (1 - try_divide(labelled, all_labelled))
    )
    is_significant = (variance > 0) & (
        F.abs(bad - labelled * base_rate) >= config.z_score * sqrt(variance)
    )
    is_constant = (col("pages") == col("all_pages")) & (
        col("pages") >= config.min_pages
    )
    share_bucket = zeroifnull(F.round(try_divide(bad, labelled) / config.share_step))
    node = struct(
        "parent", when(is_significant | is_constant, share_bucket).alias("share")
    )
    merged = store(with_totals.select("branch", node.alias("node")))

    first = F.min("branch.segment")
    last = F.max("branch.segment")
    name = (
        when(col("node.share").isNull(), "*")
        .when(first == last, first)
        .otherwise(format_string("{%s..%s}", first, last))
    )
    names = merged.groupBy("node").agg(name.alias("name"))
    return lookup_join(merged, names, "node", "inner").select("branch", "name")


def _with_purity(leaves: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    def smooth_bad_share(prior: Column | float) -> Column:
        return (F.sum("bad") + config.smoothing * prior) / (
            F.sum("labelled") + config.smoothing
        )

    leaves = leaves.withColumn("host", col("leaf.host"))
    hosts = leaves.groupBy("host").agg(
        smooth_bad_share(config.prior).alias("host_purity")
    )
    leaves = leaves.withColumn("node", struct("host", "template"))
    nodes = lookup_join(leaves, hosts, "host", "inner").groupBy("node")
    purities = nodes.agg(smooth_bad_share(F.max("host_purity")).alias("purity"))
    template = coalesce(nullif("template", lit("")), lit("/")).alias("template")
    return lookup_join(leaves, purities, "node", "inner").select(
        "leaf", template, "purity"
    )
