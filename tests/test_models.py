"""Tests that check the models against brute-force reference implementations or on held-out data."""

from __future__ import annotations

import logging
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.models import queries, recommendations, text_rating, votes
from starloom.sources.tables import Star, read_table, create_small_df
from starloom.storage.folders import Logbook
from tests.samples import curated_row, fact_row, make_df, write_tables
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    data_folder,
    to_tuples,
    run_sql,
    settings,
    get_shuffle_write_bytes,
)

DATED_FACTS_SQL = """
    SELECT product_category, star_rating, verified_purchase_flag::INT AS verified, vine_flag::INT AS vine,
           year::INT - 2005 AS t, t * t AS t2
    FROM fact_reviews JOIN dim_category USING (category_key) JOIN dim_date USING (date_key)
"""


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request, odd_tables):
    return odd_tables if request.param == "odd" else data_folder(request.param)


def reference_fits(folder, feature_cols):
    for category, category_pdf in (
        run_sql(folder, DATED_FACTS_SQL).to_pandas().groupby("product_category")
    ):
        design_matrix = np.column_stack(
            [np.ones(len(category_pdf)), category_pdf[feature_cols]]
        )
        coefs, _, rank, _ = np.linalg.lstsq(
            design_matrix, category_pdf.star_rating.to_numpy(float)
        )
        yield category, len(category_pdf), *(
            coefs.tolist() if rank == len(coefs) else [None] * len(coefs)
        )


def test_rating_effects_match_reference_regression(spark, folder):
    assert_same_rows(
        queries.rating_effects_model(spark, folder),
        list(reference_fits(folder, ["verified", "vine", "t"])),
    )


def test_trend_curves_match_reference_regression(spark, folder):
    fits = reference_fits(folder, ["t", "t2"])
    expected = [
        (*fit, 2005 - fit[3] / (2 * fit[4]) if (fit[4] or 0) > 1e-9 else None)
        for fit in fits
    ]
    assert_same_rows(queries.rating_trend_curve(spark, folder), expected)


@pytest.mark.parametrize("odd", [False, True])
def test_adjusted_ratings_match_reference_implementation(spark, odd_tables, odd):
    folder = odd_tables if odd else data_folder("sf0.01")
    facts_pdf = run_sql(
        folder,
        "FROM fact_reviews WHERE customer_key IS NOT NULL AND product_key IS NOT NULL",
    ).to_pandas()
    global_mean = facts_pdf.star_rating.mean()
    customer_bias = 0
    for _ in range(10):
        by_product = (facts_pdf.star_rating - global_mean - customer_bias).groupby(
            facts_pdf.product_key
        )
        product_bias = by_product.transform("sum") / (by_product.transform("size") + 5)
        by_customer = (facts_pdf.star_rating - global_mean - product_bias).groupby(
            facts_pdf.customer_key
        )
        customer_bias = by_customer.transform("sum") / (
            by_customer.transform("size") + 5
        )
    product_groups = facts_pdf.assign(adjusted=global_mean + product_bias).groupby(
        "product_key"
    )
    expected = [
        (
            int(key),
            len(group),
            float(group.star_rating.mean()),
            float(group.adjusted.max()),
        )
        for key, group in product_groups
    ]
    with settings(spark, CLUSTER_LIKE_SETTINGS if odd else {}):
        assert_same_rows(queries.reviewer_adjusted_ratings(spark, folder), expected)


def test_vote_model_ranks_voted_reviews_higher_without_label_leakage(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "starloom")
    folder = data_folder("sf0.01")
    scored_df = queries.vote_likelihood_model(spark, folder)
    columns = "review_id, etl_processed_at, total_votes > 0"
    recent_sql = (
        f"SELECT {columns} FROM curated_reviews WHERE review_date >= '2023-01-01'"
    )
    assert_same_rows(scored_df.drop("vote_probability"), run_sql(folder, recent_sql))

    voted_scores, unvoted_scores = (
        [row[3] for row in to_tuples(scored_df) if row[2] is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(voted_scores, unvoted_scores)).mean() + 1) / 2
    assert auc > 0.66 and votes.area_under_roc(scored_df) == pytest.approx(
        auc, abs=1e-12
    )
    assert "area under the ROC curve" in caplog.text

    altered_votes = F.expr("if(review_date >= '2023-01-01', 7, total_votes)")
    curated_df = read_table(spark, folder, "curated_reviews").withColumn(
        "total_votes", altered_votes
    )
    rescored_df = votes.score_vote_likelihood(
        curated_df, queries.RECENT_FROM, f"{tmp_path}/model"
    )
    assert_same_rows(rescored_df.drop("was_voted"), scored_df.drop("was_voted"))


def test_text_model_beats_mean_baseline(spark, caplog):
    caplog.set_level(logging.INFO, "starloom")
    folder = data_folder("sf0.01")
    base_sql = "FROM curated_reviews WHERE star_rating BETWEEN 1 AND 5 AND review_date"
    scored_df = queries.rating_from_text_model(spark, folder)
    recent_reviews = run_sql(
        folder,
        f"SELECT review_id, etl_processed_at, star_rating {base_sql} >= '2023-01-01'",
    )
    assert_same_rows(scored_df.drop("predicted_rating"), recent_reviews)

    [(train_mean,)] = to_tuples(
        run_sql(folder, f"SELECT avg(star_rating) {base_sql} < '2023-01-01'")
    )
    actual, predicted = np.array(
        to_tuples(scored_df.select("star_rating", "predicted_rating"))
    ).T
    assert np.linalg.norm(actual - predicted) < 0.75 * np.linalg.norm(
        actual - train_mean
    )
    assert (
        1 <= predicted.min() and predicted.max() <= 5 and "constant_rmse" in caplog.text
    )


def test_text_model_uses_full_text_and_no_other_features(spark, tmp_path):
    # Synthetic reviews in which a single word determines the rating.
    train_rows = [
        curated_row(review_body=body, star_rating=rating)
        for body, rating in [("superb", 5), ("dreadful", 1)] * 20
    ]
    bodies = {
        "same": "Superb",
        "twin": "Superb",
        "long": "so " * 30_000 + "DREADFUL",
        "unseen": "新しい",
        "empty": None,
    }
    test_rows = [
        curated_row(
            review_id=name,
            review_body=body,
            star_rating=rating,
            review_date=date(2024, 1, 1),
        )
        for rating, (name, body) in enumerate(bodies.items(), start=1)
    ]
    curated_df = make_df(spark, "curated_reviews", train_rows + test_rows)
    scored_df = text_rating.score_rating_from_text(
        curated_df, queries.RECENT_FROM, str(tmp_path)
    )
    predicted = {row.review_id: row.predicted_rating for row in scored_df.collect()}
    assert predicted["same"] == predicted["twin"] > 4 and predicted["long"] < 2
    assert [predicted["unseen"], predicted["empty"]] == pytest.approx([3, 3], abs=0.1)


def test_text_predictions_are_independent_of_partitioning_and_held_out_labels(
    spark, odd_tables, tmp_path
):
    curated_df = read_table(spark, odd_tables, "curated_reviews")
    cutoff = date(2021, 1, 1)
    flipped_rating = F.when(
        F.col("review_date") >= cutoff, 6 - F.col("star_rating")
    ).otherwise(F.col("star_rating"))
    original_predictions, perturbed_predictions = (
        set(
            to_tuples(
                text_rating.score_rating_from_text(
                    reviews_df, cutoff, str(tmp_path)
                ).drop("star_rating")
            )
        )
        for reviews_df in (
            curated_df,
            curated_df.withColumn("star_rating", flipped_rating).repartition(7),
        )
    )
    assert original_predictions and original_predictions == perturbed_predictions
    assert Logbook(spark, f"{tmp_path}/quality").last()["model_rmse"] > 0


@pytest.mark.parametrize(
    "query", [queries.vote_likelihood_model, queries.rating_from_text_model]
)
@pytest.mark.parametrize("cutoff", [date(1000, 1, 1), date(2021, 1, 1)])
def test_edge_case_reviews_are_scored_even_without_training_data(
    spark, odd_tables, query, cutoff
):
    scores = [row[-1] for row in query(spark, odd_tables, cutoff).collect()]
    assert scores and all(0 <= score <= 5 for score in scores)


@pytest.mark.parametrize(
    "query",
    [
        queries.reviewer_adjusted_ratings,
        queries.rating_effects_model,
        queries.rating_trend_curve,
        queries.vote_likelihood_model,
        queries.rating_from_text_model,
        queries.product_recommendations,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()


@pytest.fixture(scope="module")
def two_camps(spark, tmp_path_factory):
    """Build a synthetic star schema where customers prefer products of the same key parity, and fit a model to it."""
    rng, key_offset = random.Random(5), 2**33
    pairs = [
        (customer, product)
        for customer in range(500)
        for product in rng.sample(range(100), 15)
    ]
    pairs += [(500, product) for product in range(97)]
    facts = [
        fact_row(
            customer_key=key_offset + customer,
            product_key=key_offset + product,
            star_rating=rng.choice([4, 5]) - 3 * ((customer + product) % 2),
        )
        for customer, product in pairs
    ]
    tables = {
        "fact_reviews": [
            *facts,
            fact_row(customer_key=None),
            fact_row(product_key=None),
            facts[0],
        ],
        "dim_customer": [
            {"customer_key": key_offset + key, "customer_id": str(key)}
            for key in range(502)
        ],
        "dim_product": [
            {"product_key": key_offset + key, "product_id": str(key)}
            for key in range(101)
        ],
    }
    star = Star.in_folder(spark, write_tables(tmp_path_factory.mktemp("camps"), tables))
    return star, recommendations.fit_taste_clusters(star.facts), pairs


def test_recommendations_match_cluster_preferences(two_camps):
    star, model, _ = two_camps
    recs = recommendations.recommend(star, model).collect()
    assert (
        np.mean([(int(rec.customer_id) + int(rec.product_id)) % 2 == 0 for rec in recs])
        > 0.95
    )


def test_recommendations_are_exact_top_k_of_unreviewed_products(spark, two_camps):
    star, model, reviewed_pairs = two_camps
    unreviewed_pairs = {
        (customer, product) for customer in range(502) for product in range(100)
    } - set(reviewed_pairs)
    key_pairs = [
        (2**33 + customer, 2**33 + product) for customer, product in unreviewed_pairs
    ]
    candidates_df = create_small_df(
        spark, key_pairs, "customer_key bigint, product_key bigint"
    )
    scores = defaultdict(list)
    for customer_key, _, rating in to_tuples(model.predict(candidates_df)):
        scores[str(customer_key - 2**33)].append(rating)
    expected = [
        (customer, *rec)
        for customer, ratings in scores.items()
        for rec in enumerate(sorted(ratings, reverse=True)[:5], start=1)
    ]

    recs_df = recommendations.recommend(star, model)
    assert_same_rows(
        recs_df.select("customer_id", "recommendation_rank", "predicted_rating"),
        expected,
    )
    recommended_pairs = [
        (int(row.customer_id), int(row.product_id)) for row in recs_df.collect()
    ]
    assert (
        len(set(recommended_pairs)) == len(recommended_pairs)
        and set(recommended_pairs) <= unreviewed_pairs
    )


def test_recommendations_handle_edge_cases_with_auto_broadcast_disabled(
    spark, odd_tables
):
    unreviewed_sql = """
        SELECT customer_id, product_id FROM dim_customer, dim_product
        WHERE product_key IN (SELECT product_key FROM fact_reviews WHERE customer_key IS NOT NULL)
        EXCEPT
        SELECT customer_id, product_id
        FROM fact_reviews JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key)
    """
    candidates = set(to_tuples(run_sql(odd_tables, unreviewed_sql)))
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        recs = to_tuples(
            queries.product_recommendations(spark, odd_tables).select(
                "customer_id", "product_id"
            )
        )
    assert len(set(recs)) == len(recs) and set(recs) <= candidates
    candidate_counts = Counter(customer for customer, _ in candidates)
    assert Counter(customer for customer, _ in recs) == {
        customer: min(count, 5) for customer, count in candidate_counts.items()
    }


def test_additional_iterations_do_not_shuffle_ratings_or_customers(spark):
    ratings_df = spark.range(60_000).selectExpr(
        "id DIV 6 AS customer_key",
        "pmod(xxhash64(id), 40) AS product_key",
        "int(5 - 4 * ((customer_key + product_key) % 2)) AS star_rating",
    )

    def measure_shuffle_bytes(iterations: int) -> int:
        bytes_before = get_shuffle_write_bytes(spark)
        assert (
            recommendations.fit_taste_clusters(
                ratings_df, sweeps=iterations
            ).quality.taste_weight
            > 0
        )
        return get_shuffle_write_bytes(spark) - bytes_before

    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert (
            measure_shuffle_bytes(3) - measure_shuffle_bytes(1)
        ) / 2 < ratings_df.count()


def test_model_is_independent_of_block_count(two_camps, monkeypatch):
    star, model, _ = two_camps
    monkeypatch.setattr("starloom.models.offsets.BLOCK_CUSTOMERS", 70)
    refitted_model = recommendations.fit_taste_clusters(star.facts)
    assert refitted_model.quality == pytest.approx(model.quality)
    assert_same_rows(refitted_model.customers, model.customers)


def test_taste_model_beats_mean_baseline_on_held_out_ratings(spark):
    facts_df = read_table(spark, data_folder("sf0.01"), "fact_reviews")
    is_held_out = F.expr("pmod(hash(review_id), 5) = 0")
    scored_df = recommendations.fit_taste_clusters(
        facts_df.where(~is_held_out)
    ).predict(facts_df.where(is_held_out))
    actual, predicted = np.array(
        to_tuples(scored_df.select("star_rating", "predicted_rating").dropna())
    ).T
    assert np.linalg.norm(actual - predicted) < 0.97 * np.linalg.norm(
        actual - actual.mean()
    )


def test_taste_clusters_beat_bias_only_baseline_and_personalize_recommendations(spark):
    recs = queries.product_recommendations(spark, data_folder("sf0.01")).collect()
    assert (
        recs[0].held_out_rmse < 0.99 * recs[0].offsets_only_rmse
        and recs[0].taste_weight > 0.2
    )
    products_by_customer = defaultdict(frozenset)
    for rec in recs:
        products_by_customer[rec.customer_id] |= {rec.product_id}
    assert max(Counter(products_by_customer.values()).values()) < 0.3 * len(
        products_by_customer
    )


def test_model_without_taste_signal_fits_single_cluster_on_all_ratings(spark):
    facts = [
        fact_row(customer_key=key, product_key=key, star_rating=1 + 4 * (key % 2))
        for key in range(60)
    ]
    model = recommendations.fit_taste_clusters(
        make_df(spark, "fact_reviews", facts), sweeps=1
    )
    assert model.quality.taste_weight == 0
    assert (
        all((rating > 3) == key % 2 for key, [rating] in to_tuples(model.products))
        and model.products.count() == 60
    )
