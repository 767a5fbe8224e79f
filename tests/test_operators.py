"""Test operators against brute-force results on skewed data spread across many partitions."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5

from parcelake.operators.components import label_components
from parcelake.operators.cooccurrence import frequent_pairs
from parcelake.operators.dedupe import count_duplicates, get_latest_records
from parcelake.operators.geometric_median import geometric_medians
from parcelake.operators.joins import lookup_join
from parcelake.operators.ordered import runs, scan_in_order
from parcelake.operators.quantiles import MEDIAN, cumulative_counts, quantile
from parcelake.operators.spatial import SiteIndex
from tests.support import (
    assert_same_rows,
    final_plan,
    min_distance_sum,
    sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("spread")


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def events(rng):
    """Return (key, time, amount, label) rows with two hot keys and occasional label changes."""
    rows, label = [], None
    for time in range(1500):
        label = (
            rng.choice([None, "a", "b"]) if rng.random() < 0.1 and time < 700 else label
        )
        key = rng.choice(["hot", "hot", None, f"key{rng.randrange(100)}"])
        rows.append((key, time, rng.randrange(-5, 50), label))
    return rows


EVENT_SCHEMA = "key string, time int, amount int, label string"


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def test_lookup_join_preserves_rows_and_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
    dim_df = spark.createDataFrame(
        [(1, "one"), (None, "null"), (3, "three")], "key int, v string"
    )
    assert_same_rows(
        lookup_join(df, dim_df, "key"),
        [(1, "one"), (1, "one"), (2, None), (None, None)],
    )


def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    dim_df = spark.range(60_000).groupBy((col("id") % 50_000).alias("key")).count()
    joined_df = lookup_join(df.withColumn("padding", md5(F.bin("id"))), dim_df, "key")
    skew_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        plan = final_plan(
            joined_df.groupBy("key").agg(F.max("padding"), F.sum("count"))
        )
    assert "skew=true" in plan


def test_dedupe_returns_whole_latest_record_and_counts_duplicates(spark):
    rows = [
        ("a", 1, 1, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("a", 2, 2, None),
    ]
    versions_df = spark.createDataFrame(
        rows, "key string, day int, id int, value string"
    )
    assert_same_rows(get_latest_records(versions_df, ["key"], ["day", "id"]), rows[-1:])
    assert_same_rows(
        count_duplicates(versions_df), [(*row, n) for row, n in Counter(rows).items()]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_and_leads_span_partitions(spark, events, keys):
    expected = []
    for group in group_by_key(events).values() if keys else [events]:
        running_totals = list(accumulate(row[2] for row in group))
        next_labels = [row[3] for row in group[1:]] + [None]
        expected += [
            (*row, *derived)
            for row, *derived in zip(group, running_totals, next_labels)
        ]
        expected[-len(group) :] = [
            (*row, running_totals[-1]) for row in expected[-len(group) :]
        ]
    events_df = spark.createDataFrame(events, EVENT_SCHEMA)
    result_df = scan_in_order(
        events_df, keys, ["time"], sums=["amount"], leads=["label"]
    )
    columns = [*events_df.columns, "running_amount", "next_label", "total_amount"]
    assert_same_rows(result_df.select(columns), expected)


def test_runs_span_partitions(spark, events):
    expected = []
    for key, group in group_by_key(events).items():
        periods = [list(rows) for _, rows in groupby(group, key=lambda row: row[3])]
        end_times = [period[0][1] for period in periods[1:]] + [None]
        for run_number, (period, end_time) in enumerate(
            zip(periods, end_times), start=1
        ):
            expected.append(
                (key, run_number, period[0][3], period[0][1], end_time, len(period))
            )
    events_df = spark.createDataFrame(events, EVENT_SCHEMA)
    assert_same_rows(runs(events_df, ["key"], ["time"], "label"), expected)


def test_quantiles_are_exact(spark, events):
    probs = [MEDIAN, Fraction(9, 10), Fraction(1)]
    expected = [
        (
            key,
            *(
                sorted(row[2] for row in rows)[math.ceil(p * len(rows)) - 1]
                for p in probs
            ),
        )
        for key, rows in group_by_key(events).items()
    ]
    counts_df = cumulative_counts(
        spark.createDataFrame(events, EVENT_SCHEMA), ["key"], "amount"
    )
    assert_same_rows(
        counts_df.groupBy("key").agg(*(quantile("amount", p) for p in probs)), expected
    )


def test_connected_components_handle_long_chain_and_star_graphs(spark, rng):
    nodes = rng.sample(range(1000), 1000)
    chain, star, ring, *isolated = (
        nodes[:500],
        nodes[500:900],
        nodes[900:990],
        *zip(nodes[990:]),
    )
    edges = [*zip(chain, chain[1:]), *((node, star[0]) for node in star)]
    edges += [*zip(ring, ring[1:] + ring[:1]), *zip(ring[1:], ring)]
    expected = [
        (n, min(comp), len(comp))
        for comp in (chain, star, ring, *isolated)
        for n in comp
    ]
    edges_df = spark.createDataFrame(rng.sample(edges, len(edges)), "a int, b int")
    components_df = label_components(
        spark.createDataFrame(zip(nodes), "id int"), "id", edges_df
    )
    assert_same_rows(components_df, expected)


@pytest.mark.parametrize(
    "min_baskets, small_basket", [(1, 4), (2, 4), (3, 4), (2, 1), (2, 100)]
)
def test_frequent_pairs_are_exact_for_baskets_of_any_size(
    spark, rng, min_baskets, small_basket
):
    baskets = [
        rng.sample(range(60), size)
        for size in [55, 30, 30, 9, 6, 5, *[1, 2, 3, 4] * 20]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = frequent_pairs(
        spark.createDataFrame(rows, "basket int, item int"), min_baskets, small_basket
    )
    assert_same_rows(
        pairs_df, [(*pair, n) for pair, n in pair_counts.items() if n >= min_baskets]
    )


def test_frequent_pairs_avoid_pair_explosion_for_large_basket(spark):
    large_basket_df = spark.range(300_000).selectExpr("-1 AS basket", "id AS item")
    small_baskets_df = spark.range(10).selectExpr("id div 2 AS basket", "id AS item")
    expected = [(item, item + 1, 2) for item in range(0, 10, 2)]
    assert_same_rows(
        frequent_pairs(large_basket_df.union(small_baskets_df), 2), expected
    )


def random_locations(rng, count):
    """Return fixed edge-case coordinates plus ``count`` random ones.

    Samples cover a dense cluster, both sides of the antimeridian, a pole and the whole globe.
    """
    samplers = [
        lambda: (rng.gauss(-23.5, 0.01), rng.gauss(-46.6, 0.01)),
        lambda: (rng.gauss(-23.5, 0.5), rng.gauss(-46.6, 0.5)),
        lambda: (rng.gauss(0, 0.2), rng.choice([-1, 1]) * rng.uniform(179.7, 180)),
        lambda: (rng.uniform(89.7, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    edge_cases = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (0.0, 0.0)]
    return edge_cases + [rng.choice(samplers)() for _ in range(count)]


def haversine_km(start, end):
    dlat, dlng = (math.radians(b - a) for a, b in zip(start, end))
    cos_lat = math.cos(math.radians(start[0])) * math.cos(math.radians(end[0]))
    return 12742 * math.asin(
        math.sqrt(math.sin(dlat / 2) ** 2 + cos_lat * math.sin(dlng / 2) ** 2)
    )


@pytest.mark.parametrize("sites_per_leaf", [3, 1000])
def test_site_index_queries_match_brute_force(spark, rng, sites_per_leaf):
    sites = random_locations(rng, 400)
    points = random_locations(rng, 150)
    site_rows = [
        (site_id, *coords, 1 + site_id % 3) for site_id, coords in enumerate(sites)
    ]
    index = SiteIndex(
        spark.createDataFrame(
            site_rows, "site int, lat double, lng double, weight long"
        ),
        sites_per_leaf,
    )
    radii = [rng.choice([1.0, 25.0, 3000.0, 30000.0]) for _ in points]
    queries_df = spark.createDataFrame(
        [
            (query_id, *coords, radii[query_id])
            for query_id, coords in enumerate(points)
        ],
        "id int, lat double, lng double, radius_km double",
    )
    distances = [[haversine_km(point, site) for site in sites] for point in points]
    nearest = [
        (query_id, row.index(min(row)), min(row))
        for query_id, row in enumerate(distances)
    ]
    assert_same_rows(index.nearest(queries_df, "id"), nearest)

    weights = [
        (
            query_id,
            sum(site[3] for site, km in zip(site_rows, row) if km <= radii[query_id]),
        )
        for query_id, row in enumerate(distances)
    ]
    result_df = index.within(queries_df, "id").groupBy("id").sum("weight")
    assert_same_rows(result_df, [row for row in weights if row[1]])


def test_geometric_medians_are_near_optimal_for_edge_cases(spark):
    np_rng = np.random.default_rng(7)
    angles = np_rng.uniform(0, 2 * np.pi, 3000)
    shapes = {
        "one point": [(5.0, 5.0)] * 3,
        "two points": [(0.0, 0.0), (3.0, 4.0)],
        "a line": [(t, 2 * t) for t in np_rng.normal(size=50)],
        "a thin cloud": np_rng.normal(size=(50, 2)) * (30, 1e-6),
        "a corner that just holds": [(0.0, 0.0), (1.0, 0.0), (-0.5001, 0.866)],
        "a tight town with strays": [
            *np_rng.normal(size=(500, 2)) * 1e-4,
            (80, 170),
            (-80, -170),
        ],
        "two towns": np.repeat([(0, 40), (40, 0)], 1500, axis=0)
        + np_rng.normal(size=(3000, 2)) / 9,
        "a town off the axes' medians": np.repeat(
            [(0, 0), (50, 9), (9, 50)], (900, 600, 600), 0
        )
        + np_rng.normal(size=(2100, 2)) / 9,
        "a ring": np.column_stack([np.cos(angles), np.sin(angles)]),
    }
    rows = [
        (name, float(a), float(b)) for name, points in shapes.items() for a, b in points
    ]
    points_df = spark.createDataFrame(rows, "shape string, lat double, lng double")
    medians = sorted_rows(geometric_medians(points_df, "shape"))
    assert len(medians) == len(shapes)
    for name, count, *median in medians:
        cost = np.hypot(*(np.array(shapes[name]) - median).T).sum()
        assert count == len(shapes[name])
        assert cost <= 1.001 * min_distance_sum(shapes[name]) + 1e-6 * count, name


def test_geometric_medians_converge_for_two_equal_sized_clusters(spark):
    np_rng = np.random.default_rng(7)
    centers = np.repeat(np_rng.normal(size=(500, 2, 2)), 6, axis=1)
    groups = centers + np_rng.normal(size=centers.shape) / 100
    rows = [
        (group_id, *point)
        for group_id, points in enumerate(groups.tolist())
        for point in points
    ]
    points_df = spark.createDataFrame(rows, "id int, lat double, lng double")
    for group_id, _, *median in sorted_rows(geometric_medians(points_df, "id")):
        cost = np.hypot(*(groups[group_id] - median).T).sum()
        assert cost <= 1.001 * min_distance_sum(groups[group_id]) + 12e-6
