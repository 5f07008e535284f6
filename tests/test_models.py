"""Test fitted results against dense linear algebra and trained models on holdout data."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from econpulse.functions.text import normalize_tag
from econpulse.models import ConvergenceCriteria, forecast, regimes, tags, text, topics
from econpulse.models.consensus import consensus_index, regional_consensus_index
from econpulse.models.trend import MONTHLY_SMOOTHING, series_smooth_trend, add_hp_trend
from econpulse.plans.studies import compute_agency_inflation, get_price_levels
from econpulse.schemas import AGENCIES, INDICATORS, MACRO, NEWS, RAW_NEWS, RAW_ROW_KEY
from econpulse.sources.tables import Tables
from tests.comparison import (
    assert_dataframes_equal,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.odd_tables import write_table

PRICES_SCHEMA = (
    "region_id bigint, agency_id bigint, month_date date, indicator_value double"
)


def month(offset: int) -> date:
    return date(2010 + offset // 12, offset % 12 + 1, 1)


def assert_optimal_trends(result) -> None:
    for _, series in result.toPandas().groupby(["agency_id", "indicator_id"]):
        series, identity = series.sort_values("month_date"), np.eye(len(series))
        second_diff = np.diff(identity, 2, axis=0)
        system = identity + MONTHLY_SMOOTHING * second_diff.T @ second_diff
        expected = np.linalg.solve(system, series["indicator_value"])
        np.testing.assert_allclose(series["trend"], expected, rtol=1e-7, atol=1e-7)


def test_hp_trend_on_stored_series(spark, odd):
    trends = series_smooth_trend(spark, odd.folder)
    assert collect_sorted_values(trends, "record_id") == collect_sorted_values(
        odd.macro.dropna(), "record_id"
    )
    assert_optimal_trends(trends)


@pytest.mark.parametrize("lengths", [[1], [1, 2, 3, 4, 5, 8, 130, 204]])
def test_hp_trend_on_short_and_long_series(frame, lengths):
    rng = random.Random(0)
    rows = [
        (0, month(n), size, 1, rng.uniform(-5, 300))
        for size in lengths
        for n in range(size)
    ]
    assert_optimal_trends(add_hp_trend(frame(MACRO, rng.sample(rows, len(rows)))))


def test_consensus_index_matches_least_squares_fit(spark, odd, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    prices = get_price_levels(odd).toPandas()
    single_shard_df = consensus_index(get_price_levels(odd), shares=1)
    for result in (regional_consensus_index(spark, odd.folder), single_shard_df):
        index = result.toPandas().sort_values("month_date")
        for region, rows in prices.groupby("region_id"):
            month_dummies = pd.get_dummies(rows["month_date"])
            design = np.c_[
                month_dummies.iloc[:, 1:], pd.get_dummies(rows["agency_id"])
            ].astype(float)
            coefficients = np.linalg.lstsq(design, np.log(rows["indicator_value"]))[0]
            expected = 100 * np.exp(
                np.r_[0, coefficients[: month_dummies.shape[1] - 1]]
            )
            actual = index[index["region_id"] == region]
            np.testing.assert_allclose(actual["consensus_index"], expected, rtol=1e-9)
            assert actual["agency_count"].tolist() == month_dummies.sum().tolist()


def test_disconnected_months_get_separate_base_months(frame):
    readings = [(1, 0, 50.0), (1, 2, 55.0), (2, 2, 1000.0), (2, 4, 2000.0)]
    readings += [(3, 1, 8.0), (3, 3, 4.0), (4, 5, 7.0)]
    prices = frame(
        PRICES_SCHEMA, [(1, agency, month(n), value) for agency, n, value in readings]
    )
    expected = [(0, 100), (1, 100), (0, 110), (1, 50), (0, 220), (5, 100)]
    assert collect_sorted_rows(
        consensus_index(prices), "month_date", "base_month", "consensus_index"
    ) == [
        (month(n), month(base), pytest.approx(index))
        for n, (base, index) in enumerate(expected)
    ]


def test_forecast_beats_mean_baseline_and_saved_model_is_reusable(
    spark, sample_folder, tmp_path
):
    path = str(tmp_path / "model")
    tables = Tables(spark, sample_folder)
    backtest = forecast.inflation_forecast(
        spark, sample_folder, model_path=path
    ).toPandas()
    inflation = compute_agency_inflation(get_price_levels(tables), 1).toPandas()
    is_training = inflation["month_date"] < forecast.BACKTEST_START_DATE

    months = pd.to_datetime(inflation["month_date"]).dt.to_period("M")
    observed = set(zip(inflation["agency_id"], months))
    has_previous = [
        (agency, period - 1) in observed
        for agency, period in zip(inflation["agency_id"], months)
    ]
    assert len(backtest) == (~is_training & np.array(has_previous)).sum() > 500

    error = (backtest["predicted_inflation"] - backtest["actual_inflation"]).abs()
    baseline_error = (
        inflation["inflation"][is_training].mean() - backtest["actual_inflation"]
    ).abs()
    assert error.notna().all() and error.mean() <= 0.8 * baseline_error.mean()

    outlook = forecast.inflation_outlook(spark, sample_folder, path)
    next_months = (
        get_price_levels(tables)
        .groupBy("agency_id")
        .agg(F.add_months(F.max("month_date"), 1))
    )
    predicted = outlook.dropna(subset="predicted_inflation")
    assert collect_sorted_rows(
        predicted, "agency_id", "month_date"
    ) == collect_sorted_rows(next_months)


def test_outlook_starts_from_latest_price_despite_gaps(spark, tmp_path):
    months_by_agency = {1: range(25), 2: [*range(20), 24], 3: range(0, 25, 3), 4: [30]}
    prices = [
        (agency, n, 100 * 1.01**n + n % 3)
        for agency, months in months_by_agency.items()
        for n in months
    ]
    write_table(
        tmp_path,
        MACRO,
        [(0, month(n), agency, 1, price) for agency, n, price in prices],
    )
    write_table(
        tmp_path,
        AGENCIES,
        [(agency, str(agency), "", 1) for agency in months_by_agency],
    )
    write_table(tmp_path, INDICATORS, [(1, "CPIAUCSL")])
    write_table(tmp_path, NEWS, [])
    outlook = forecast.inflation_outlook(spark, str(tmp_path))
    is_plausible = F.col("predicted_inflation").between(-3, 5)
    columns = ("agency_id", "month_date", F.isnull("previous_inflation"), is_plausible)
    assert collect_sorted_rows(outlook, *columns) == [
        (1, month(25), False, True),
        (2, month(25), True, True),
        (3, month(25), True, True),
        (4, month(31), True, True),
    ]


def test_forecast_features_have_no_lookahead_leakage(odd):
    cutoff = date(2021, 6, 1)
    full_features = forecast.build_forecast_features(get_price_levels(odd), odd.news)
    truncated_features = forecast.build_forecast_features(
        get_price_levels(odd).where(F.col("month_date") < cutoff),
        odd.news.where(F.col("news_date") < cutoff),
    )
    columns = ["agency_id", "month_date", *forecast.PREDICTORS]
    up_to_cutoff = full_features.where(F.col("month_date") <= cutoff)
    assert_dataframes_equal(
        truncated_features.select(columns), up_to_cutoff.select(columns)
    )


def test_regimes_converge_and_are_ordered_by_inflation(spark, folder):
    rows = regimes.macro_regime_clusters(spark, folder).toPandas()
    features = rows[list(regimes.FEATURE_COLUMNS)]
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(rows["regime"]).mean()
    assert centroids.index.tolist() == [1, 2, 3, 4]
    assert centroids["inflation_yoy"].is_monotonic_increasing
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) + 1 == rows["regime"]).mean() >= 0.98


def test_four_distinct_points_use_all_regimes_despite_duplicates_and_outliers(frame):
    values = [0.0] * 200 + [1.0, 1e3, 1e6]
    df = frame("x double, constant double", [(value, 0.1) for value in values])
    assigned = regimes.assign_regimes(df, df.columns).distinct()
    assert collect_sorted_rows(assigned, "x", "regime") == [
        (0.0, 1),
        (1.0, 2),
        (1e3, 3),
        (1e6, 4),
    ]


def error_relative_to_majority_baseline(
    actual: pd.Series, predicted: pd.Series
) -> float:
    return (actual != predicted).mean() / (actual != actual.mode()[0]).mean()


def test_label_model_on_holdout_articles(spark, sample_folder, tmp_path):
    path = str(tmp_path / "model")
    tables = Tables(spark, sample_folder)
    result = text.sentiment_label_model(spark, sample_folder, model_path=path)
    rows = result.toPandas()
    probabilities = rows[["p_positive", "p_negative", "p_neutral"]]
    assert rows["news_date"].min() >= text.CLASSIFIER_HOLDOUT_START
    assert (
        error_relative_to_majority_baseline(
            rows["cached_label"], rows["predicted_label"]
        )
        <= 0.55
    )
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.idxmax(axis=1) == "p_" + rows["predicted_label"]).all()

    examples = text.build_labelled_examples(tables.raw_news, tables.scores)
    holdout_df = examples.where(F.col("news_date") >= text.CLASSIFIER_HOLDOUT_START)
    assert_dataframes_equal(
        text.predict_labels(LogisticRegressionModel.load(path), holdout_df), result
    )


def test_tag_model_on_holdout_articles(spark, sample_folder):
    rows = tags.news_tag_model(spark, sample_folder).toPandas()
    tagged = rows.dropna(subset="given_tag")
    assert len(tagged) < len(rows) and set(rows["predicted_tag"]) <= set(
        tagged["given_tag"]
    )
    assert (
        error_relative_to_majority_baseline(
            tagged["given_tag"], tagged["predicted_tag"]
        )
        <= 0.55
    )


def test_tag_model_with_thousands_of_tags(spark, tmp_path):
    rng = random.Random(0)
    vocabularies = [
        ["".join(rng.choices("abcdefgh", k=9)) for _ in range(6)] for _ in range(5000)
    ]
    rows = [
        (year, number, None, "Title", f"tag {number}", f"1/1/{year}", " ".join(words))
        for year in ("2019", "2020", "2022")
        for number, words in enumerate(vocabularies)
    ]
    write_table(tmp_path, RAW_NEWS, rows)
    predictions = tags.news_tag_model(spark, str(tmp_path)).toPandas()
    assert len(predictions) == 5000
    assert (predictions["given_tag"] == predictions["predicted_tag"]).mean() > 0.99


def test_non_convergence_is_logged(spark, odd_folder, caplog):
    text.sentiment_score_backfill_model(
        spark, odd_folder, until=ConvergenceCriteria(max_steps=2)
    )
    assert "the score model had not settled after 2 steps" in caplog.text


def test_topics_are_identified_from_high_frequency_words(frame):
    groups = [["rates", "bank"], ["oil", "barrel"]]
    articles = frame(
        "n int, words array<string>", [(n, [*groups[n % 2], "the"]) for n in range(40)]
    )
    topic_names = collect_sorted_values(
        topics.assign_topics(articles, themes=2), "theme_words"
    )
    assert Counter(topic_names) == {"bank rates the": 20, "barrel oil the": 20}


def test_large_partition_is_split_before_clustering(frame, monkeypatch):
    original_fit, partition_sizes = KMeans.fit, []

    def spy_fit(estimator, vectors):
        partition_sizes.extend(
            collect_sorted_values(
                vectors.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        return original_fit(estimator, vectors)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    monkeypatch.setattr(topics, "WORDS_PER_TASK", 400)
    groups = [["rates", "bank"], ["oil", "barrel"]]
    articles = frame(
        "n int, words array<string>",
        [(n, [*groups[n % 2], "the"]) for n in range(1_000)],
    )
    topic_names = collect_sorted_values(
        topics.assign_topics(articles.coalesce(1), themes=2), "theme_words"
    )
    assert Counter(topic_names) == {"bank rates the": 500, "barrel oil the": 500}
    assert sum(partition_sizes) == 1_000 and max(partition_sizes) <= 150


def test_score_model_on_holdout_articles(spark, sample_folder):
    news = Tables(spark, sample_folder).news.dropna(subset="title").toPandas()
    rows = text.sentiment_score_backfill_model(spark, sample_folder).toPandas()
    training = news[news["news_date"] < text.SCORE_HOLDOUT_START][
        "sentiment_score"
    ].dropna()
    assert (
        len(rows) == len(news) - len(training)
        and rows["predicted_score"].between(-1, 1).all()
    )
    scores_by_title = rows.merge(news, on="article_id").groupby("title")[
        "predicted_score"
    ]
    assert scores_by_title.nunique().max() == 1
    rmse = ((rows["predicted_score"] - rows["stored_score"]) ** 2).mean() ** 0.5
    assert rmse <= 0.85 * ((training.mean() - rows["stored_score"]) ** 2).mean() ** 0.5


def test_topic_purity_against_held_out_tags(spark, sample_folder):
    raw_df = Tables(spark, sample_folder).raw_news
    topics_df = topics.assign_topics(topics.deduplicate_articles(raw_df)).join(
        raw_df, list(RAW_ROW_KEY)
    )
    rows = (
        topics_df.select("theme_id", normalize_tag("tag").alias("tag"))
        .dropna()
        .toPandas()
    )
    top_tag_counts = rows.groupby("theme_id")["tag"].agg(
        lambda group: max(Counter(group).values())
    )
    assert top_tag_counts.sum() / len(rows) > 0.5


def test_monthly_topic_shares_sum_to_one(spark, odd):
    rows = topics.news_topic_model(spark, odd.folder, themes=3).toPandas()
    np.testing.assert_allclose(rows.groupby("month_date")["share"].sum(), 1)
    assert (
        rows["article_count"].sum() == topics.deduplicate_articles(odd.raw_news).count()
    )


@pytest.mark.parametrize(
    "report, prediction",
    [
        (forecast.inflation_outlook, "predicted_inflation"),
        (text.sentiment_label_model, "sentiment_score"),
        (tags.news_tag_model, "predicted_tag"),
        (text.sentiment_score_backfill_model, "predicted_score"),
    ],
)
def test_edge_case_rows_get_non_null_predictions(spark, odd_folder, report, prediction):
    predictions = report(spark, odd_folder).toPandas()[prediction]
    assert len(predictions) > 0 and predictions.notna().all()
