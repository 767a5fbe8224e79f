"""Tests for model accuracy on held-out data, target leakage and prediction coverage."""

import random
from collections import Counter

import numpy as np
import pytest

from parcelake.lakehouse import Lakehouse
from parcelake.marketplace import Marketplace
from parcelake.models import (
    categories,
    delivery_time,
    demand,
    freight,
    recommendations,
    segments,
)
from tests.support import (
    DATASETS,
    assert_same_rows,
    connect_duckdb,
    sorted_rows,
    write_exports,
)

pytestmark = pytest.mark.usefixtures("scalable_plans")

IS_SCORED = "order_purchase_timestamp >= '2024-09-01'"
SCORED_ORDERS = f"raw_orders WHERE {IS_SCORED}"
IN_SCORED_ORDER = f"order_id IN (SELECT order_id FROM {SCORED_ORDERS})"
DAYS = "order_delivered_customer_date::DATE - order_purchase_timestamp::DATE"
DELAY = "order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE"
LINES = "(SELECT DISTINCT * FROM raw_order_items JOIN raw_orders USING (order_id))"


def fetch(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


def to_pandas(df):
    return df.toArrow().to_pandas()


def make_modified_copy(data_dir, output_dir, statement):
    connection = connect_duckdb(data_dir)
    connection.execute(statement)
    for dataset in DATASETS:
        connection.execute(
            f"COPY {dataset.table} TO '{output_dir}/{dataset.table}.parquet'"
        )
    return str(output_dir)


def test_late_delivery_risk_meets_auc_and_calibration_thresholds(spark, large_dir):
    predictions = to_pandas(delivery_time.late_delivery_risk(spark, large_dir)).dropna()
    is_late = predictions.was_late.astype(bool)
    mann_whitney_u = (
        predictions.late_probability.rank()[is_late].sum()
        - is_late.sum() * (is_late.sum() + 1) / 2
    )
    assert mann_whitney_u / is_late.sum() / (~is_late).sum() > 0.8
    assert predictions.late_probability.mean() == pytest.approx(
        is_late.mean(), abs=0.02
    )


def test_late_delivery_risk_covers_all_holdout_orders(spark, any_dir):
    predictions = sorted_rows(delivery_time.late_delivery_risk(spark, any_dir))
    orders = fetch(
        any_dir, f"SELECT DISTINCT order_id, {DELAY} > 0 FROM {SCORED_ORDERS}"
    )
    assert_same_rows(
        [(order_id, was_late) for order_id, _, was_late in predictions], orders
    )
    assert all(0 <= probability <= 1 for _, probability, _ in predictions)


def test_delivery_estimates_beat_median_baseline_and_meet_on_time_rate(
    spark, large_dir
):
    predictions = to_pandas(
        delivery_time.delivery_days_estimate(spark, large_dir)
    ).dropna()
    [(median,)] = fetch(
        large_dir, f"SELECT median({DAYS}) FROM raw_orders WHERE NOT {IS_SCORED}"
    )
    mae = (predictions.predicted_days - predictions.actual_days).abs().mean()
    assert mae < 0.8 * (median - predictions.actual_days).abs().mean()
    assert 0.88 < (predictions.actual_days <= predictions.promise_days).mean() < 0.93


def test_delivery_estimates_cover_all_holdout_orders(spark, any_dir):
    predictions = sorted_rows(delivery_time.delivery_days_estimate(spark, any_dir))
    orders = fetch(any_dir, f"SELECT DISTINCT order_id, {DAYS} FROM {SCORED_ORDERS}")
    assert_same_rows([(row[0], row[3]) for row in predictions], orders)
    assert all(
        0 <= predicted_days <= promise_days
        for _, predicted_days, promise_days, _ in predictions
    )


@pytest.mark.parametrize(
    "job", [delivery_time.late_delivery_risk, delivery_time.delivery_days_estimate]
)
def test_delivery_models_do_not_leak_post_purchase_data(
    spark, medium_dir, tmp_path, job
):
    masked_dir = make_modified_copy(
        medium_dir,
        tmp_path,
        f"""UPDATE raw_orders SET order_status = NULL, order_approved_at = NULL,
                order_delivered_carrier_date = NULL, order_delivered_customer_date = NULL
            WHERE {IS_SCORED}""",
    )
    full_df, masked_df = (job(spark, data_dir) for data_dir in (medium_dir, masked_dir))
    assert sorted_rows(full_df.select(full_df.columns[:-1])) == sorted_rows(
        masked_df.select(masked_df.columns[:-1])
    )


def test_saved_delivery_model_scores_without_retraining(spark, small_dir, lake_root):
    expected_df = delivery_time.delivery_days_estimate(spark, small_dir)
    model = delivery_time.DeliveryTimeModel.load(
        Lakehouse(spark).models, "delivery_days"
    )
    features_df = delivery_time.order_features(Marketplace(spark, small_dir))
    predictions_df = model.score(features_df.where("purchase_date >= '2024-09-01'"))
    assert_same_rows(predictions_df.select(expected_df.columns), expected_df)


def test_freight_estimates_beat_median_baseline(spark, large_dir):
    predictions = to_pandas(freight.freight_estimate(spark, large_dir)).dropna()
    training_lines = f"{LINES} WHERE NOT {IS_SCORED}"
    [(median,)] = fetch(
        large_dir, f"SELECT median(freight_value) FROM {training_lines}"
    )
    mae = (predictions.predicted_freight - predictions.freight_value).abs().mean()
    assert mae < 0.5 * (median - predictions.freight_value).abs().mean()


def test_freight_estimates_cover_all_holdout_order_lines(spark, any_dir):
    predictions = sorted_rows(freight.freight_estimate(spark, any_dir))
    holdout_query = (
        f"SELECT order_id, order_item_id, freight_value FROM {LINES} WHERE {IS_SCORED}"
    )
    assert_same_rows([row[:3] for row in predictions], fetch(any_dir, holdout_query))
    assert all(0 <= row[3] < float("inf") for row in predictions)


def test_saved_freight_model_does_not_depend_on_holdout_labels(
    spark, small_dir, tmp_path, lake_root
):
    mask_labels_sql = (
        f"UPDATE raw_order_items SET freight_value = NULL WHERE {IN_SCORED_ORDER}"
    )
    expected = sorted_rows(freight.freight_estimate(spark, small_dir))
    freight.freight_estimate(
        spark, make_modified_copy(small_dir, tmp_path, mask_labels_sql)
    )
    model = freight.FreightModel.load(Lakehouse(spark).models, "freight")
    features_df = freight.line_features(Marketplace(spark, small_dir))
    predictions_df = model.quote(features_df.where("purchase_date >= '2024-09-01'"))
    assert_same_rows(
        predictions_df.drop("purchase_date", "charged_kg", "distance_km"), expected
    )


def test_category_imputation_meets_accuracy_threshold(spark, large_dir):
    predictions = to_pandas(categories.category_imputation(spark, large_dir)).dropna()
    assert (predictions.known_category == predictions.predicted_category).mean() > 0.75


def test_category_imputation_assigns_known_category_to_all_products(spark, any_dir):
    predictions = sorted_rows(categories.category_imputation(spark, any_dir))
    products = fetch(
        any_dir,
        """SELECT DISTINCT product_id, if(name SIMILAR TO ' *|outros', NULL, name)
           FROM (SELECT product_id, product_category_name AS name FROM raw_products)""",
    )
    assert_same_rows([row[:2] for row in predictions], products)
    assert {row[2] for row in predictions} <= {
        category for _, category in products if category
    }


def test_category_imputation_does_not_leak_own_label(spark, small_dir, tmp_path):
    unique_labels_sql = "UPDATE raw_products SET product_category_name = product_id"
    predictions_df = categories.category_imputation(
        spark, make_modified_copy(small_dir, tmp_path, unique_labels_sql)
    )
    assert all(
        predicted not in (label, None)
        for _, label, predicted in sorted_rows(predictions_df)
    )


@pytest.mark.parametrize(
    "expected",
    [[("a", "x", "y"), ("b", "y", "x")], [("a", "x", None), ("b", None, "x")]],
)
def test_category_imputation_handles_single_training_example(spark, tmp_path, expected):
    data_dir = write_exports(tmp_path, products=[row[:2] for row in expected])
    assert_same_rows(categories.category_imputation(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["small_dir", "medium_dir", "large_dir"])
def test_buyer_segments_form_compact_clusters(spark, request, data):
    buyers = to_pandas(segments.buyer_segments(spark, request.getfixturevalue(data)))
    log_features = np.log1p(buyers[list(segments.MEASURES)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.spend.is_monotonic_decreasing
    )
    assert (squared_distances.argmin(axis=1) + 1 == buyers.segment).mean() > 0.98
    assert (
        squared_distances[np.arange(len(buyers)), buyers.segment - 1].mean() < 0.4 * 3
    )


def test_segmentation_covers_all_buyers(spark, any_dir):
    segmented = sorted_rows(segments.buyer_segments(spark, any_dir))
    buyers = fetch(
        any_dir,
        """SELECT customer_unique_id, max(max(bought)) OVER () - max(bought),
                  count(DISTINCT order_id),
                  greatest(sum(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2))), 0)
           FROM (SELECT DISTINCT *, order_purchase_timestamp::DATE AS bought
                 FROM raw_orders JOIN raw_customers USING (customer_id)
                 LEFT JOIN raw_order_items USING (order_id))
           WHERE customer_unique_id IS NOT NULL AND bought IS NOT NULL GROUP BY 1""",
    )
    assert_same_rows([row[:4] for row in segmented], buyers)
    assert all(1 <= row[4] <= 5 for row in segmented)


def purchases(data_dir, predicate):
    rows = fetch(
        data_dir,
        f"""SELECT customer_unique_id AS buyer, list(product_id)
            FROM {LINES} JOIN raw_customers USING (customer_id)
            WHERE buyer IS NOT NULL AND product_id IS NOT NULL AND {predicate} GROUP BY buyer""",
    )
    return {buyer: set(products) for buyer, products in rows}


def collect_recommendations(spark, data_dir):
    recs_by_buyer = {}
    rows = sorted_rows(recommendations.product_recommendations(spark, data_dir))
    for buyer, rank, product in rows:
        assert recs_by_buyer.setdefault(buyer, {}).setdefault(rank, product) == product
    return recs_by_buyer


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    history = purchases(large_dir, f"NOT {IS_SCORED}")
    holdout = purchases(large_dir, IS_SCORED)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )[:1000]
    recs_by_buyer = collect_recommendations(spark, large_dir)
    hits = 0
    baseline_hits = 0
    for buyer in history.keys() & holdout.keys():
        hits += not holdout[buyer].isdisjoint(recs_by_buyer[buyer].values())
        baseline_recs = [
            product for product in best_sellers if product not in history[buyer]
        ][:10]
        baseline_hits += not holdout[buyer].isdisjoint(baseline_recs)
    assert hits > 1.3 * baseline_hits


def test_recommends_up_to_ten_unpurchased_products_per_buyer(spark, any_dir):
    history = purchases(any_dir, f"NOT {IS_SCORED}")
    recs_by_buyer = collect_recommendations(spark, any_dir)
    all_products = set().union(*history.values())
    assert recs_by_buyer.keys() == history.keys()
    for buyer, recs_by_rank in recs_by_buyer.items():
        candidates = all_products - history[buyer]
        assert sorted(recs_by_rank) == list(range(1, min(10, len(candidates)) + 1))
        assert len(candidates.intersection(recs_by_rank.values())) == len(recs_by_rank)


def test_recommendations_match_brute_force_scoring(spark, spread):
    rng = random.Random(7)
    category_by_product = {f"p{i}": f"c{i % 7}" for i in range(2500)}
    baskets = [
        {f"p{int(rng.expovariate(0.05))}" for _ in range(n)} for n in [1, 3, 30] * 20
    ]
    baskets += [category_by_product.keys() - {"p7", "p2400"}, set(category_by_product)]
    rows = [
        (buyer, p, category_by_product[p])
        for buyer, basket in enumerate(baskets)
        for p in basket
    ]
    buyer_counts = Counter(row[1] for row in rows)
    sales = Counter(row[2] for row in rows)
    expected = []
    for buyer, basket in enumerate(baskets):
        category_counts = Counter(category_by_product[p] for p in basket)
        boost = {
            c: recommendations.MARKET_WEIGHT
            + category_counts[c] / (sales[c] / len(rows))
            for c in sales
        }
        ranked = sorted(
            (-buyer_counts[p] * boost[category_by_product[p]], p)
            for p in buyer_counts.keys() - basket
        )
        expected += [
            (buyer, rank, p) for rank, (_, p) in enumerate(ranked[:10], start=1)
        ]
    purchases_df = spark.createDataFrame(
        rows, ["customer_unique_id", "product_id", "category_name"]
    )
    assert_same_rows(recommendations.recommend(purchases_df, 10), expected)


def test_recommendations_and_forecasts_do_not_leak_future_sales(
    spark, medium_dir, tmp_path
):
    delete_future_sql = (
        "DELETE FROM raw_orders WHERE order_purchase_timestamp >= '2024-09-02'"
    )
    data_dirs = medium_dir, make_modified_copy(medium_dir, tmp_path, delete_future_sql)
    assert collect_recommendations(spark, data_dirs[0]) == collect_recommendations(
        spark, data_dirs[1]
    )
    assert_same_rows(
        *(
            demand.category_demand_forecast(spark, data_dir).drop("actual_units")
            for data_dir in data_dirs
        )
    )


def weekly_units(data_dir):
    rows = fetch(
        data_dir,
        f"""SELECT coalesce(nullif(product_category_name, ''), 'outros'),
                   date_trunc('week', order_purchase_timestamp)::DATE::VARCHAR AS monday, count(*)
            FROM {LINES} LEFT JOIN (SELECT DISTINCT * FROM raw_products) USING (product_id)
            WHERE monday IS NOT NULL GROUP BY ALL""",
    )
    return {(category, week_start): units for category, week_start, units in rows}


def test_forecasts_beat_naive_last_week_baseline(spark, large_dir):
    units = weekly_units(large_dir)
    forecasts_df = demand.category_demand_forecast(spark, large_dir)
    errors = [
        (abs(forecast - actual), abs(units.get((category, "2024-08-26"), 0) - actual))
        for category, _, forecast, actual in sorted_rows(forecasts_df)
    ]
    model_error, baseline_error = np.sum(errors, axis=0)
    assert model_error < 0.9 * baseline_error


def test_forecasts_cover_eight_weeks_for_each_category_with_history(spark, any_dir):
    units = weekly_units(any_dir)
    week_starts = np.datetime64("2024-09-02") + 7 * np.arange(8)
    expected = [
        (category, week_start.item(), units.get((category, str(week_start)), 0))
        for category in {
            category for category, week_start in units if week_start < "2024-09-02"
        }
        for week_start in week_starts
    ]
    forecasts = sorted_rows(demand.category_demand_forecast(spark, any_dir))
    assert_same_rows([(*row[:2], row[3]) for row in forecasts], expected)
    assert all(0 <= row[2] < float("inf") for row in forecasts)


def test_market_forecast_captures_trend_and_yearly_seasonality():
    history = {week: 1000 + 5 * week + week % 3 for week in range(-80, 0)}
    history[-50] *= 2
    assert demand.forecast_market(history, 4) == pytest.approx(
        [1000, 1005, 2020, 1015], rel=0.01
    )


def test_market_trend_uses_full_history_and_ignores_outlier_date():
    history = {week: 5000 + 5 * week for week in range(-400, -110)} | {-105_000: 1}
    assert demand.forecast_market(history, 2) == pytest.approx([5000, 5005])


def test_category_imputation_is_accurate_with_1000_categories(spark, tmp_path):
    def make_features(category_id):
        return [4 ** int(digit) for digit in f"{category_id:03d}"]

    products = [
        (f"p{i}", f"c{i % 1000}", *make_features(i % 1000)) for i in range(6000)
    ]
    predictions = to_pandas(
        categories.category_imputation(
            spark, write_exports(tmp_path, products=products)
        )
    )
    assert (predictions.known_category == predictions.predicted_category).mean() > 0.98


def reference_naive_bayes(spark, data_dir):
    """Return each product's out-of-fold naive Bayes prediction, scoring every category."""
    market = Marketplace(spark, data_dir)
    products = to_pandas(categories._assign_folds(categories._product_features(market)))
    feature_cols = list(categories.FEATURES)
    predictions = {}
    for fold, holdout in products.groupby("fold"):
        train = products[(products.fold != fold) & products.known_category.notna()]
        x_holdout, class_scores = holdout[feature_cols].to_numpy(float), []
        for category, class_rows in train.groupby("known_category"):
            x_class, prior = class_rows[feature_cols], len(class_rows) / len(train)
            variance = (
                (((x_class - x_class.mean()) ** 2).sum() + 0.5) / (x_class.count() + 2)
            ).to_numpy()
            log_likelihoods = -np.log(variance) / 2 - (
                x_holdout - x_class.mean().to_numpy()
            ) ** 2 / (2 * variance)
            log_likelihoods = np.where(
                np.isnan(x_holdout), 0, np.nan_to_num(log_likelihoods, nan=-4.5)
            )
            seller_counts = Counter(class_rows.seller_id.dropna())
            log_priors = np.log(
                [seller_counts[seller] + 10 * prior for seller in holdout.seller_id]
            )
            class_scores.append(
                [
                    (score, prior, category)
                    for score in (log_priors + log_likelihoods.sum(axis=1)).round(9)
                ]
            )
        predictions |= {
            product: max(scores)[2]
            for product, scores in zip(holdout.product_id, zip(*class_scores))
        }
    return predictions


def test_predicts_rare_category_when_features_overlap_common_categories(
    spark, tmp_path, spread
):
    samples = [
        (f"common{i}", size) for i in range(7) for size in (5, 100, 100, 2000) * 20
    ]
    samples += [("rare", 100)] * 15 + [(None, 100)]
    products = [
        (f"p{i}", category, *[size] * 7) for i, (category, size) in enumerate(samples)
    ]
    data_dir = write_exports(tmp_path, products=products)
    predictions = {
        row[0]: row[2]
        for row in sorted_rows(categories.category_imputation(spark, data_dir))
    }
    assert predictions[products[-1][0]] == "rare"
    assert predictions == reference_naive_bayes(spark, data_dir)


def test_category_imputation_matches_reference_naive_bayes(spark, large_dir):
    predictions = to_pandas(categories.category_imputation(spark, large_dir))
    expected = predictions.product_id.map(reference_naive_bayes(spark, large_dir))
    assert (predictions.predicted_category != expected).sum() == 0
