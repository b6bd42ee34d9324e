"""Tests that the models beat their baselines on held-out data without data leakage."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lendscope.models import forecasts, format_classifier, seasonal_clusters, topics
from lendscope.models.results import store_results
from lendscope.sources.stored import read_stored_table
from lendscope.sources.tables import read_checkouts
from tests.support import assert_rows, query_reference_rows, make_df, collect_tuples

MONTHS = range(1, 13)
FORECASTS = [forecasts.format_demand_forecast, forecasts.title_demand_forecast]


def test_seasonal_clusters_converge_and_beat_peak_month_baseline(spark, data_dir):
    reference_sql = """
        SELECT title, checkout_month, sum(n)::INT FROM titled_loans
        WHERE title IN (SELECT title FROM titled_loans GROUP BY title HAVING count(DISTINCT checkout_year) >= 3)
        GROUP BY ALL
    """
    totals = {}
    for title, month, total in query_reference_rows(reference_sql, data_dir):
        totals.setdefault(title, np.zeros(12))[month - 1] = total
    result = seasonal_clusters.seasonal_title_clusters(read_checkouts(spark, data_dir))
    titles, peak_months, cluster_ids, distances = zip(*collect_tuples(result.titles))
    profiles = np.array([totals[title] / totals[title].sum() for title in titles])

    def compute_assigned_centroids(labels):
        return np.array([profiles[labels == label].mean(axis=0) for label in labels])

    centroids = compute_assigned_centroids(np.array(cluster_ids))
    min_distances = (
        ((profiles[:, None] - np.unique(centroids, axis=0)) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert sorted(titles) == sorted(totals)
    assert list(peak_months) == list(profiles.argmax(axis=1) + 1)
    assert distances == pytest.approx(((profiles - centroids) ** 2).sum(axis=1))
    assert np.mean(min_distances >= np.array(distances) - 1e-12) >= 0.95
    assert (
        sum(distances)
        <= (
            (profiles - compute_assigned_centroids(profiles.argmax(axis=1) // 2)) ** 2
        ).sum()
        + 1e-9
    )
    for cluster_id, centroid, size in collect_tuples(result.clusters):
        assert cluster_id in range(6)
        assert (size, centroid) == (
            cluster_ids.count(cluster_id),
            pytest.approx(centroids[cluster_ids.index(cluster_id)]),
        )


def test_format_forecast_beats_historical_mean_baseline(spark, sample_dir, tmp_path):
    result = store_results(
        forecasts.format_demand_forecast(read_checkouts(spark, sample_dir)),
        str(tmp_path),
    )
    reference_sql = """
        SELECT material_group, month(month_start), total_checkouts,
               sum(total_checkouts) FILTER (year(month_start) < 2024) OVER (PARTITION BY material_group) / 228 AS mean
        FROM monthly_series QUALIFY year(month_start) = 2024 AND mean > 0
    """
    expected = query_reference_rows(reference_sql, sample_dir)
    model_error = sum(
        abs(forecast - actual)
        for *_, actual, forecast in collect_tuples(result.predictions)
    )
    baseline_error = sum(abs(mean - actual) for *_, actual, mean in expected)

    assert_rows(
        result.predictions.drop("forecast_checkouts"), [row[:3] for row in expected]
    )
    assert_rows(
        read_stored_table(spark, f"{tmp_path}/scores"), [(model_error, baseline_error)]
    )
    assert model_error <= 0.85 * baseline_error


def test_format_forecast_preserves_seasonality_and_ignores_outlier(spark):
    seasonal_rows = [
        ("BOOK", year, month, "200" if month == 7 else "100")
        for year in range(2005, 2024)
        for month in MONTHS
    ]
    predictions = forecasts.format_demand_forecast(
        make_df(spark, [*seasonal_rows, ("BOOK", 2023, 11, "50,000")])
    ).predictions
    forecast = {
        row.checkout_month: row.forecast_checkouts for row in predictions.collect()
    }
    assert forecast == pytest.approx(
        {month: 200 if month == 7 else 100 for month in MONTHS}, rel=0.1
    )


def test_title_forecast_beats_previous_year_baseline(spark, sample_dir):
    predictions, scores = forecasts.title_demand_forecast(
        read_checkouts(spark, sample_dir)
    )
    reference_sql = """
        SELECT title, sum(if(checkout_year = 2023, n, 0))::INT AS previous, sum(if(checkout_year = 2024, n, 0))::INT
        FROM titled_loans GROUP BY title HAVING previous > 0
    """
    previous, actual, forecast = np.log1p(collect_tuples(predictions.drop("title"))).T
    model_error = np.mean((forecast - actual) ** 2)
    baseline_error = np.mean((previous - actual) ** 2)

    assert_rows(
        predictions.drop("forecast_checkouts"),
        query_reference_rows(reference_sql, sample_dir),
    )
    assert_rows(scores, [(model_error, baseline_error)])
    assert model_error <= 0.8 * baseline_error


@pytest.mark.parametrize("model", FORECASTS)
def test_forecasts_are_finite_and_have_no_target_year_leakage(
    spark, awkward_dir, model
):
    checkouts = read_checkouts(spark, awkward_dir)
    full_data_predictions = collect_tuples(
        model(checkouts).predictions.drop("actual_checkouts")
    )
    assert_rows(
        model(checkouts.filter("checkout_year < 2024")).predictions.drop(
            "actual_checkouts"
        ),
        full_data_predictions,
    )
    assert full_data_predictions and all(
        0 <= row[-1] < math.inf for row in full_data_predictions
    )


@pytest.mark.parametrize("model", FORECASTS)
@pytest.mark.parametrize("years", [[2023], [2010, 2023], [2022, 2023]])
def test_forecasts_handle_sparse_history(spark, model, years):
    predictions = model(
        make_df(spark, [("BOOK", year, 5, "4", "Only") for year in years])
    ).predictions.collect()
    assert predictions and all(0 <= row.forecast_checkouts < 10 for row in predictions)


def test_format_classifier_beats_majority_class_baseline(spark, sample_dir):
    predictions, scores = format_classifier.missing_format_prediction(
        read_checkouts(spark, sample_dir)
    )
    held_out = predictions.filter("is_test AND known_group IS NOT NULL").collect()
    accuracy = np.mean([row.known_group == row.predicted_group for row in held_out])
    baseline = np.mean([row.known_group == "BOOK" for row in held_out])
    assert_rows(scores, [(len(held_out), accuracy, baseline)])
    assert accuracy >= baseline + 0.2


def test_format_classifier_labels_every_item_without_test_label_leakage(
    spark, awkward_dir
):
    checkouts = read_checkouts(spark, awkward_dir)
    predictions = format_classifier.missing_format_prediction(checkouts).predictions
    reference_sql = """
        SELECT title, creator, publisher, if(count(material_type) > 0, material_group, NULL), length(title) % 5 = 0
        FROM counted WHERE title IS NOT NULL GROUP BY title, creator, publisher, material_group
        QUALIFY row_number() OVER (
            PARTITION BY title, creator, publisher ORDER BY count(material_type) DESC, material_group
        ) = 1
    """
    non_null_predictions = predictions.dropna(subset="predicted_group")
    assert_rows(
        non_null_predictions.drop("predicted_group"),
        query_reference_rows(reference_sql, awkward_dir),
    )

    relabelled_df = checkouts.withColumn(
        "material_type", expr("if(length(title) % 5 = 0, 'SONG', material_type)")
    )
    relabelled_predictions = format_classifier.missing_format_prediction(
        relabelled_df
    ).predictions
    assert_rows(
        relabelled_predictions.drop("known_group"),
        collect_tuples(predictions.drop("known_group")),
    )


@pytest.mark.parametrize("formats", [[None], ["SONG"], ["SONG", "BOOK"]])
def test_format_classifier_handles_few_or_no_labels(spark, formats):
    df = make_df(
        spark,
        [
            (material_type, 2020, 1, "1", f"Title {i}")
            for i, material_type in enumerate(formats)
        ],
    )
    predictions = format_classifier.missing_format_prediction(df).predictions.collect()
    assert {row.predicted_group for row in predictions} <= {
        material_type or "Other" for material_type in formats
    }


def test_topics_recover_known_themes_including_items_without_subjects(spark):
    rng = random.Random(2)
    words_by_theme = {
        "Seafaring": ["anchor", "mast"],
        "Cooking": ["broth", "oven"],
        "Music": ["drum", "chord"],
    }
    theme_by_title, rows = {}, []
    for i in range(300):
        theme = rng.choice(list(words_by_theme))
        title = f"The {rng.choice(['old', 'new', 'last'])} {rng.choice(words_by_theme[theme])} {i}"
        subjects = rng.choice([None, theme, f"{theme}, Fiction"])
        theme_by_title[title] = theme
        rows.append(("BOOK", 2020, 1, "1", title, None, None, None, None, subjects))

    items = topics.subject_topics(make_df(spark, rows), k=3).items.collect()
    assert len(items) == 300
    assert all(
        theme_by_title[item.title].lower() in item.theme.split(", ")[:3]
        for item in items
    )


def spelled(number):
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in f"{number:06d}")


def test_topics_are_assigned_to_all_items_with_large_vocabulary(spark):
    rows = [
        ("BOOK", 2020, 1, "1", f"{spelled(word_id)} {copy}")
        for word_id in range(15_000)
        for copy in range(3)
    ]
    assert (
        topics.subject_topics(make_df(spark, rows))
        .items.filter("topic_id IS NOT NULL")
        .count()
        == 45_000
    )


def test_format_classifier_learns_rare_features_in_large_vocabulary(spark):
    def make_row(material_type, title, publisher):
        return material_type, 2020, 1, "1", title, *[None] * 5, publisher

    # Each of the 70,000 words appears in two items with the same format.
    rows = [
        make_row(
            ["BOOK", "SONG"][i % 2],
            f"T{copy}{i:05d}",
            " ".join(map(spelled, range(10 * i, 10 * i + 10))),
        )
        for i in range(7000)
        for copy in range(2)
    ]
    rows += [
        make_row("SONG", "T200000", "Zither"),
        make_row("BOOK", "T200001", "Quill"),
    ]
    rows += [make_row(None, "T300000", "Zither"), make_row(None, "T300001", "Quill")]
    predictions = format_classifier.missing_format_prediction(
        make_df(spark, rows)
    ).predictions
    unlabelled_df = predictions.filter("known_group IS NULL").select(
        "publisher", "predicted_group"
    )
    assert_rows(unlabelled_df, [("Zither", "SONG"), ("Quill", "BOOK")])


@pytest.mark.parametrize(
    "model", [topics.subject_topics, seasonal_clusters.seasonal_title_clusters]
)
def test_model_logs_non_convergence(spark, sample_dir, caplog, model):
    model(read_checkouts(spark, sample_dir), tolerance=0, max_iterations=1)
    assert "still changing after 1 iterations" in caplog.text


def test_topic_shares_preserve_checkout_totals_and_sum_to_one(spark, data_dir):
    shares = topics.subject_topics(read_checkouts(spark, data_dir)).shares
    reference_sql = "SELECT checkout_year, material_group, sum(n)::INT, 1::DOUBLE FROM dated_loans GROUP BY 1, 2"
    expected = query_reference_rows(reference_sql, data_dir)
    assert_rows(
        shares.groupBy("checkout_year", "material_group").sum(
            "total_checkouts", "share"
        ),
        expected,
    )
