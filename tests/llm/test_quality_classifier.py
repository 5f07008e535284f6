import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from econpulse.llm.arrays import Texts
from econpulse.llm.quality_classifier import (
    MIN_STDDEV,
    TrainingConfig,
    fit_quality_model,
    build_quality_examples,
    score_quality,
)
from econpulse.llm.quality_features import compute_feature_matrix
from econpulse.llm.reports import quality_scores, read_table
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_DOCS, prose, stored_rows

N_GOOD, N_ALL, N_TRUSTED = 1400, 2000, 500


def corrupt_text(text: str, mode: int) -> str:
    """Return a deliberately low-quality version of the text: uppercased, symbol-heavy or repetitive."""
    return [text.upper(), text.replace(" ", " $$ "), " ".join(text.split()[:5] * 20)][
        mode % 3
    ]


TEXTS = [
    prose(100, n) if n < N_GOOD else corrupt_text(prose(100, n), n)
    for n in range(N_ALL)
]


@pytest.fixture(scope="module")
def examples(frame):
    trusted_df = frame("doc_id long", [*zip(range(N_TRUSTED)), (0,), (None,), (-7,)])
    return build_quality_examples(frame(DOCS_SCHEMA, enumerate(TEXTS)), trusted_df)


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(examples)


def test_learns_prior_and_classes_without_negative_labels(frame, model):
    assert model.prior == pytest.approx(N_GOOD / N_ALL, abs=0.03)
    predictions = collect_sorted_rows(
        score_quality(frame(DOCS_SCHEMA, enumerate(TEXTS)), model),
        "doc_id",
        "predicted",
    )
    assert (
        np.mean(
            [label == (doc_id < N_GOOD) for doc_id, label in predictions[N_TRUSTED:]]
        )
        > 0.99
    )


def test_weights_minimize_non_negative_pu_risk(model):
    features = np.column_stack(
        [
            compute_feature_matrix(Texts([text.encode() for text in TEXTS])),
            np.ones(N_ALL),
        ]
    )
    l2_penalty = TrainingConfig().penalty * np.maximum(
        features.var(axis=0), MIN_STDDEV**2
    )

    def compute_risk(weights: np.ndarray) -> float:
        positive_loss = np.logaddexp(0, -features @ weights)
        negative_loss = np.logaddexp(0, features @ weights)
        negative_risk = (
            negative_loss.mean() - model.prior * negative_loss[:N_TRUSTED].mean()
        )
        return (
            model.prior * positive_loss[:N_TRUSTED].mean()
            + max(negative_risk, 0)
            + l2_penalty @ weights**2 / 2
        )

    weights = np.array(model.weights)
    perturbations = np.random.default_rng(0).normal(0, 0.05, (300, len(weights)))
    assert (
        min(compute_risk(weights + delta) for delta in perturbations)
        > compute_risk(weights) - 1e-4
    )


def test_edge_case_scores_depend_only_on_text(frame, model):
    scored_rows = collect_sorted_rows(
        score_quality(frame(DOCS_SCHEMA, EDGE_CASE_DOCS).repartition(4), model),
        "text",
        "score",
    )
    assert len(scored_rows) == len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert len({(text or "", score) for text, score in scored_rows}) == len(
        {text or "" for text, _ in scored_rows}
    )


@pytest.mark.parametrize(
    "trusted", [[], [(8,)], [(doc_id,) for doc_id, _ in EDGE_CASE_DOCS]]
)
def test_fits_edge_cases_with_no_few_or_all_docs_trusted(frame, trusted):
    docs_df = frame(DOCS_SCHEMA, EDGE_CASE_DOCS)
    fitted_model = fit_quality_model(
        build_quality_examples(docs_df, frame("doc_id long", trusted))
    )
    scores = collect_sorted_values(score_quality(docs_df, fitted_model), "score")
    assert all(0 <= score <= 1 for score in scores) and (
        trusted or set(scores) == {0.5}
    )


def test_warns_when_not_converged_after_max_passes(examples):
    with pytest.warns(UserWarning, match="after 2 passes"):
        fit_quality_model(examples, TrainingConfig(prior=0.7, max_passes=2))


def test_report_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_folder, tmp_path
):
    report_pdf = (
        quality_scores(spark, sample_folder).toPandas().set_index("doc_id").sort_index()
    )
    assert report_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in report_pdf.index
    ]
    labels = stored_rows(sample_folder, "labels", "doc_id", "quality")
    for quality in (0, 1):
        class_pdf = report_pdf.loc[
            [doc_id for doc_id, label in labels if label == quality]
        ]
        assert (class_pdf[class_pdf.held_out].predicted == quality).mean() > 0.9

    is_held_out = F.col("doc_id").isin(report_pdf.index[report_pdf.held_out].tolist())
    flipped_quality = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels_df = read_table(spark, sample_folder, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    rerun_scores = [
        score
        for _, score in collect_sorted_rows(
            quality_scores(spark, tmp_path), "doc_id", "score"
        )
    ]
    assert rerun_scores == pytest.approx(report_pdf.score.tolist())
