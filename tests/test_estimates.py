"""Check jobs with no SQL equivalent against brute-force results and error bounds."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from parcelake.analytics import baskets, buyers, geography, network, sampling, sellers
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    min_distance_sum,
    sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("scalable_plans")

ORDERS = """(SELECT DISTINCT * FROM raw_orders)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)"""


def test_approx_buyer_counts_are_within_five_percent(spark, any_dir):
    exact_counts = connect_duckdb(any_dir).sql(f"""
        SELECT ['state_month', 'state', 'month', 'all'][grouping(state, bought) + 1], state, bought,
               count(*), count(DISTINCT customer_unique_id)
        FROM (SELECT *, customer_state AS state,
                     date_trunc('month', order_purchase_timestamp)::DATE AS bought FROM {ORDERS})
        WHERE customer_unique_id IS NOT NULL AND bought IS NOT NULL
        GROUP BY CUBE (state, bought) HAVING count(*) > 0""")
    approx_counts = sorted_rows(buyers.approx_buyer_counts(spark, any_dir))
    for actual, expected in zip(
        approx_counts, sorted_rows(exact_counts.fetchall()), strict=True
    ):
        assert actual[:4] == expected[:4]
        assert abs(actual[4] - expected[4]) <= max(2, 0.05 * expected[4])


def test_delivery_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    lanes = connect_duckdb(any_dir).sql(f"""
        SELECT seller_state, customer_state, list(h ORDER BY h)
        FROM (SELECT DISTINCT order_id, seller_state, customer_state,
                     epoch(order_delivered_customer_date - order_purchase_timestamp) / 3600 AS h
              FROM {ORDERS} JOIN raw_order_items USING (order_id)
              LEFT JOIN raw_sellers USING (seller_id))
        WHERE h >= 0 GROUP BY ALL""")
    approx_quantiles = sorted_rows(sellers.approx_delivery_quantiles(spark, any_dir))
    for actual, (*lane, hours) in zip(
        approx_quantiles, sorted_rows(lanes.fetchall()), strict=True
    ):
        n = len(hours)
        assert actual[:3] == (*lane, n)
        for quantile, value in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert pytest.approx(value, rel=1e-12) in hours[min_rank - 1 : max_rank]


def test_stratified_sample_selects_ten_percent_per_state(spark, any_dir):
    state_by_order = dict(
        connect_duckdb(any_dir)
        .sql(f"SELECT order_id, customer_state FROM {ORDERS}")
        .fetchall()
    )
    stratum_sizes = Counter(state_by_order.values())
    sample = sorted_rows(sampling.stratified_order_sample(spark, any_dir))
    quotas = {state: math.ceil(size / 10) for state, size in stratum_sizes.items()}
    assert Counter(state for _, state, _ in set(sample)) == quotas
    assert len(sample) == sum(quotas.values())
    for order_id, state, weight in sample:
        assert (state, weight) == (
            state_by_order[order_id],
            stratum_sizes[state] / quotas[state],
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, medium_dir):
    sample = sorted_rows(sampling.stratified_order_sample(spark, medium_dir))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert (
            sorted_rows(sampling.stratified_order_sample(spark, medium_dir)) == sample
        )
    reseeded_sample = sorted_rows(
        sampling.stratified_order_sample(spark, medium_dir, seed=1)
    )
    assert len(set(sample) & set(reseeded_sample)) < len(sample) / 4


def test_robust_centers_minimize_total_distance_within_tolerance(spark, any_dir):
    points_by_zip = connect_duckdb(any_dir).sql("""
        SELECT geolocation_zip_code_prefix AS zip, list([geolocation_lat, geolocation_lng])
        FROM raw_geolocation
        WHERE zip IS NOT NULL AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
        GROUP BY zip""")
    centers = sorted_rows(geography.zip_robust_centers(spark, any_dir))
    for actual, (zip_code, points) in zip(
        centers, sorted_rows(points_by_zip.fetchall()), strict=True
    ):
        assert actual[:2] == (zip_code, len(points))
        total_distance = np.hypot(*(np.array(points) - actual[2:]).T).sum()
        assert total_distance <= 1.001 * min_distance_sum(points) + 1e-6 * len(points)


def test_hub_placement_matches_reference_weighted_kmeans(spark, any_dir):
    orders_by_zip = connect_duckdb(any_dir).sql(f"""
        SELECT lat, lng, count(*) AS orders
        FROM {ORDERS}
        JOIN (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
                     avg(geolocation_lng) AS lng FROM raw_geolocation GROUP BY zip)
          ON zip = customer_zip_code_prefix AND abs(lat) <= 90 AND abs(lng) <= 180
        GROUP BY zip, lat, lng ORDER BY orders DESC, zip""")
    weighted_points = np.array(orders_by_zip.fetchall()).reshape(-1, 3)
    points = weighted_points[:, :2]
    order_counts = weighted_points[:, 2]
    hubs, expected = points[:10].copy(), []
    for _ in range(20 if len(hubs) else 0):
        nearest_hub = ((points[:, None] - hubs) ** 2).sum(axis=2).argmin(axis=1)
        expected = []
        for index in range(len(hubs)):
            in_cluster = nearest_hub == index
            if in_cluster.any():
                hubs[index] = np.average(
                    points[in_cluster], axis=0, weights=order_counts[in_cluster]
                )
            counts = int(in_cluster.sum()), int(order_counts[in_cluster].sum())
            expected.append((index + 1, *hubs[index].tolist(), *counts))
    assert_same_rows(network.hub_placement(spark, any_dir), expected)


def test_frequent_category_sets_match_brute_force_itemset_counts(spark, any_dir):
    categories_by_order = connect_duckdb(any_dir).sql(
        """
        SELECT list(DISTINCT coalesce(nullif(product_category_name, ''), 'outros'))
        FROM raw_order_items LEFT JOIN raw_products USING (product_id) GROUP BY order_id"""
    )
    transactions = [
        sorted(categories) for (categories,) in categories_by_order.fetchall()
    ]
    expected, size = [], 2
    while True:
        counts = Counter(
            itemset for basket in transactions for itemset in combinations(basket, size)
        )
        frequent = {
            itemset: n
            for itemset, n in counts.items()
            if n >= max(5, len(transactions) / 2000)
        }
        if not frequent:
            break
        expected += [
            (list(itemset), size, n, n / len(transactions))
            for itemset, n in frequent.items()
        ]
        size += 1
    assert_same_rows(baskets.frequent_category_sets(spark, any_dir), expected)
