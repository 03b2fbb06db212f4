"""Test that each model beats a simple baseline on held-out months or products, without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice
from random import Random

import numpy as np
import pytest

from cupel import schemas
from cupel.learning import demand, jobs, recommendations, repeat_purchase, segments
from cupel.learning.product_categories import CategoryModel
from cupel.plans.inputs import SnapshotInputs
from cupel.session import create_local_dataframe
from cupel.sql_definitions import build_statement
from cupel.storage.scratch import materialize
from tests.support import connect_duckdb, get_sample_dir, make_multi_file_df

CUTOFF = date(2024, 7, 1)


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def split_purchases_at_cutoff(data_dir):
    """Return the known products each known customer bought before the cutoff, and on or after it."""
    before, after = defaultdict(set), defaultdict(set)
    order_lines = connect_duckdb(data_dir).sql(f"""
        SELECT sls_cust_id, sls_prd_key, sls_order_dt FROM ({build_statement(f"silver_{schemas.SALES}")})
        WHERE sls_order_dt IS NOT NULL AND sls_quantity > 0 AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info)
            AND sls_prd_key IN (SELECT prd_key[7:] FROM crm_prd_info)
    """)
    for customer, product, order_date in order_lines.fetchall():
        (before if order_date < CUTOFF else after)[customer].add(product)
    return before, after


def get_validated_offers(spark, data_dir, purchased):
    """Return each customer's recommendations, asserting they are up to ten unpurchased products ranked by score."""
    ranked = defaultdict(list)
    catalogue = set().union(*purchased.values())
    for row in sorted(
        jobs.recommend_products(spark, data_dir).toPandas().itertuples(index=False)
    ):
        ranked[row.customer_id].append(row)
    assert ranked.keys() == {
        customer for customer in purchased if purchased[customer] != catalogue
    }
    recommended = {}
    for customer, rows in ranked.items():
        _, ranks, products, scores = zip(*rows)
        recommended[customer] = set(products)
        assert ranks == tuple(
            range(1, min(10, len(catalogue) - len(purchased[customer])) + 1)
        )
        assert len((recommended[customer] & catalogue) - purchased[customer]) == len(
            rows
        )
        assert list(scores) == sorted(scores, reverse=True)
    return recommended


def test_segments_have_lower_inertia_than_monetary_scores(spark):
    data_dir = get_sample_dir("sf0.01")
    scored = (
        connect_duckdb(data_dir)
        .sql(build_statement("customer_value_report"))
        .filter("order_count > 0")
        .to_arrow_table()
    )
    customers = (
        jobs.customer_segments(spark, data_dir).toPandas().merge(scored.to_pandas())
    )
    log_features = np.log1p(customers[list(segments.MEASURES)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(customers.segment).mean().to_numpy()
    nearest_centroid = (
        ((scaled_features.to_numpy()[:, None] - centroids) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert len(customers) == scored.num_rows
    assert set(customers.segment) == set(range(5))
    assert (nearest_centroid == customers.segment).mean() >= 0.97
    assert compute_inertia(customers.segment) <= 0.8 * compute_inertia(
        customers.monetary_score
    )


def test_recovers_synthetic_segments_ordered_by_spend(spark, warehouse):
    profiles = [
        (900, 1, -40),
        (700, 1, 300),
        (10, 2, 900),
        (300, 30, 20_000),
        (3, 60, 90_000),
    ]
    rows = [
        (segment, recency_days + noise % 3, order_count, amount + noise)
        for segment, (recency_days, order_count, amount) in enumerate(profiles)
        for noise in range(30)
    ]
    customers_df = make_multi_file_df(
        spark, rows, "kind int, recency_days int, order_count long, sales_amount long"
    )
    model = segments.CustomerSegmentModel(warehouse)
    model.fit(customers_df)
    assert model.assign(customers_df).where("segment = kind").count() == len(rows)


def test_saved_segment_model_assigns_new_customers_after_fit_on_identical_rows(
    spark, warehouse
):
    schema = "recency_days int, order_count long, sales_amount long"
    segments.CustomerSegmentModel(warehouse).fit(
        create_local_dataframe(spark, [(3, 1, -20)] * 4, schema)
    )
    assert (
        segments.CustomerSegmentModel(warehouse)
        .assign(create_local_dataframe(spark, [(90, 7, 500)], schema))
        .first()
        .segment
        == 0
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repeat_purchase_model_meets_auc_and_brier_thresholds(spark, scale):
    predictions = jobs.predict_repeat_purchase(spark, get_sample_dir(scale)).toPandas()
    labels = predictions.bought_again
    assert (
        area_under_curve(predictions.probability, labels)
        >= area_under_curve(-predictions.recency_days, labels) - 0.01
    )
    assert ((predictions.probability - labels) ** 2).mean() <= 0.8 * labels.var(ddof=0)


@pytest.mark.parametrize("start", [date(2023, 7, 1), date(2023, 6, 1)])
def test_repeat_purchase_model_trains_on_about_one_year_of_history(
    spark, warehouse, start
):
    order_days_df = repeat_purchase.order_days(
        SnapshotInputs(spark, get_sample_dir("sf0.1")).silver
    )
    order_days_df = materialize(order_days_df.where(order_days_df.day >= start))
    model = repeat_purchase.RepeatPurchaseModel(warehouse)
    model.fit(order_days_df, CUTOFF)
    predictions = model.score(order_days_df, CUTOFF).toPandas()
    labels = predictions.bought_again
    assert (
        area_under_curve(predictions.probability, labels)
        >= area_under_curve(-predictions.recency_days, labels) - 0.01
    )
    assert ((predictions.probability - labels) ** 2).mean() <= 0.8 * labels.var(ddof=0)


def test_separates_repeat_customers_from_one_time_customers(spark, warehouse):
    rng, start = Random(0), date(2021, 1, 1)
    repeat_orders = [
        (customer, start + timedelta(day))
        for customer in range(60)
        for day in range(customer * 12, 1460, 40)
    ]
    one_time_orders = [
        (-customer, start + timedelta(rng.randrange(1270)))
        for customer in range(1, 200)
    ]
    date_outliers = [(-900, date(1000, 1, 1)), (-901, date(9999, 12, 31))]
    order_days_df = make_multi_file_df(
        spark,
        repeat_orders + one_time_orders + date_outliers,
        "customer_id long, day date",
    )
    model = repeat_purchase.RepeatPurchaseModel(warehouse)
    model.fit(order_days_df, CUTOFF)
    confusion_matrix = Counter(
        (row.bought_again, row.probability > 0.5)
        for row in model.score(order_days_df, CUTOFF).collect()
    )
    assert confusion_matrix == {(True, True): 60, (False, False): 200}


def test_future_orders_do_not_leak_into_repeat_probability(spark, warehouse):
    order_days_df = materialize(
        repeat_purchase.order_days(
            SnapshotInputs(spark, get_sample_dir("sf0.001")).silver
        )
    )

    def fit_and_score(df):
        model = repeat_purchase.RepeatPurchaseModel(warehouse)
        model.fit(df, CUTOFF)
        return dict(
            model.score(df, CUTOFF).select("customer_id", "probability").collect()
        )

    assert fit_and_score(order_days_df) == pytest.approx(
        fit_and_score(order_days_df.where(order_days_df.day < CUTOFF))
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark):
    data_dir = get_sample_dir("sf0.1")
    purchased, holdout = split_purchases_at_cutoff(data_dir)
    recommended = get_validated_offers(spark, data_dir, purchased)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def recommend_best_sellers(customer):
        return islice(
            (product for product in best_sellers if product not in purchased[customer]),
            recommendations.NUM_RECOMMENDATIONS,
        )

    hits = sum(
        not holdout[customer].isdisjoint(recommended[customer])
        for customer in recommended
    )
    assert hits > sum(
        not holdout[customer].isdisjoint(recommend_best_sellers(customer))
        for customer in recommended
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(0)
    catalogue = [(f"P{i:03}", f"C{i % 12}") for i in range(120)]
    purchased = {0: set(catalogue[4:]), 1: set(catalogue)}
    for customer in range(2, 150):
        weights = [(8 if i % 12 == customer % 12 else 1) / (i + 5) for i in range(120)]
        purchased[customer] = set(
            rng.choices(catalogue, weights, k=rng.randrange(1, 12))
        )
    rows = [
        (customer, *product)
        for customer in purchased
        for product in purchased[customer]
    ]
    history_df = make_multi_file_df(
        spark, rows, "customer_id long, product_number string, category string"
    )
    actual = recommendations.recommend(history_df, offers=6).collect()

    buyer_counts = Counter(row[1] for row in rows)
    category_totals = Counter(row[2] for row in rows)
    popularity_weight = min(
        row.score / buyer_counts[row.product_number] for row in actual
    )
    for customer, products in purchased.items():
        category_counts = Counter(category for _, category in products)
        candidates = set(catalogue) - products
        scores = {
            product: buyer_counts[product]
            * (
                category_counts[category] / category_totals[category]
                + popularity_weight
            )
            for product, category in candidates
        }
        recommended = [row for row in sorted(actual) if row.customer_id == customer]
        assert [row.score for row in recommended] == pytest.approx(
            sorted(scores.values(), reverse=True)[:6]
        )
        assert [row.score for row in recommended] == pytest.approx(
            [scores[row.product_number] for row in recommended]
        )


def test_recommends_all_unpurchased_products_in_small_catalogue(spark, odd_dir):
    assert get_validated_offers(spark, odd_dir, split_purchases_at_cutoff(odd_dir)[0])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_trailing_year_mean_baseline(spark, scale):
    forecasts = jobs.forecast_category_demand(spark, get_sample_dir(scale)).toPandas()
    assert set(forecasts.groupby("category").size()) == {6}
    assert (forecasts.forecast - forecasts.actual).abs().sum() <= 0.8 * (
        forecasts.baseline - forecasts.actual
    ).abs().sum()


def test_forecast_reproduces_stable_seasonality_without_leakage(spark):
    history = [
        ("Tents", date(2021 + n // 12, n % 12 + 1, 9), 100 * (n % 12 + 1))
        for n in range(42)
    ]
    edge_cases = [
        ("Tents", CUTOFF, 99_999),
        ("Tents", None, 5),
        ("Tents", date(2024, 1, 1), -5),
        ("New", CUTOFF, 5),
    ]
    sales_df = create_local_dataframe(
        spark, history + edge_cases, "category string, order_date date, quantity long"
    )
    assert sorted(demand.forecast_demand(sales_df, CUTOFF).collect()) == [
        (
            "Tents",
            date(2024, month, 1),
            99_999 if month == 7 else 0,
            650,
            pytest.approx(100 * month),
        )
        for month in range(7, 13)
    ]


def test_forecast_uses_damped_trend_with_short_history(spark):
    history = [
        ("Tents", date(2023 + n // 12, n % 12 + 1, 9), 100 * n) for n in range(6, 18)
    ]
    sales_df = create_local_dataframe(
        spark, history, "category string, order_date date, quantity long"
    )
    first, second = (
        row.forecast
        for row in sorted(demand.forecast_demand(sales_df, CUTOFF).collect())[:2]
    )
    assert 10 < second - first < 90


def test_category_model_halves_majority_class_error_on_holdout(spark):
    predictions = jobs.predict_product_category(
        spark, get_sample_dir("sf0.1")
    ).toPandas()
    labeled = predictions.dropna(subset="category")
    assert predictions.predicted_category.notna().all()
    num_errors = (labeled.predicted_category != labeled.category).sum()
    assert num_errors <= (labeled.category != labeled.category.mode()[0]).sum() / 2


def test_saved_category_model_classifies_unseen_non_ascii_and_null_names(
    spark, warehouse
):
    schema = "product_name string, cost int, product_line string, category string"
    train_rows = [(f"Model{n} Tent", 300, "Road", "Shelter") for n in range(9)] + [
        ("Tent peg", 2, "Road", None)
    ]
    train_rows += [(f"Model{n} Bötchen", 5, "n/a", " boats") for n in range(9)]
    test_rows = [
        (" new TENT", 0, "Touring", "Shelter"),
        ("bötchen-x", -1, None, " boats"),
        (None, 290, "Road", "Shelter"),
    ]
    CategoryModel(warehouse).fit(create_local_dataframe(spark, train_rows, schema))
    predictions = (
        CategoryModel(warehouse)
        .predict(create_local_dataframe(spark, test_rows, schema))
        .collect()
    )
    assert [row.predicted_category for row in predictions] == [
        row.category for row in predictions
    ]


@pytest.mark.parametrize(
    ("job", "is_sound"),
    [
        (jobs.customer_segments, "segment BETWEEN 0 AND 4"),
        (jobs.predict_repeat_purchase, "probability BETWEEN 0 AND 1"),
        (jobs.recommend_products, "score BETWEEN 0 AND 1e18"),
        (
            jobs.forecast_category_demand,
            "forecast BETWEEN 0 AND 1e18 AND baseline >= 0",
        ),
        (jobs.predict_product_category, "predicted_category IS NOT NULL"),
    ],
)
def test_models_handle_null_keys_and_empty_input(
    spark, null_keys_dir, empty_dir, job, is_sound
):
    assert job(spark, null_keys_dir).selectExpr(is_sound).distinct().collect() == [
        (True,)
    ]
    assert job(spark, empty_dir).isEmpty()
