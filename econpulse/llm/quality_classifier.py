"""Document quality classifier trained with positive-unlabelled (PU) learning.

The loss is the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator" (2017). With P the trusted documents, U all documents and a class prior p, it is

    p * loss(P as positive) + max(0, loss(U as negative) - p * loss(P as negative)).

The prior is the best bin estimate of Garg et al., "Mixture Proportion Estimation and PU Learning"
(2021). Training is full-batch: each Newton step makes one pass over the materialized features of
every document and collects only fixed-size aggregates to the driver.
"""

import math
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from econpulse.llm.columns import let, flatten_struct
from econpulse.llm.quality_features import FEATURES, text_features
from econpulse.session import materialize

# Feature rows are much smaller than texts, so training coalesces them into fewer partitions.
ROWS_PER_TASK = 1_000_000

# Number of bins in the score histogram used to estimate the prior.
SCORE_BINS = 1000

# Lower bound on a feature's standard deviation when scaling the ridge penalty.
MIN_STDDEV = 0.02

_NUM_WEIGHTS = len(FEATURES) + 1


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. `penalty` is the L2 penalty on standardised weights.

    The class `prior` is estimated if not given. Training stops when a step's predicted improvement
    is below `tolerance`, or with a warning after `max_passes`.
    """

    prior: float | None = None
    penalty: float = 0.01
    tolerance: float = 1e-5
    max_passes: int = 60


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight for each of `FEATURES`, then the intercept."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        *coefficients, intercept = self.weights
        terms = F.zip_with(
            features, F.lit(coefficients), lambda value, coef: value * coef
        )
        margin = F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term)
        return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class Risk:
    """The value, gradient and Hessian of a risk function at a given weight vector."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def __add__(self, other: "Risk") -> "Risk":
        return Risk(
            self.value + other.value,
            self.gradient + other.gradient,
            self.hessian + other.hessian,
        )

    def __rmul__(self, factor: float) -> "Risk":
        return Risk(factor * self.value, factor * self.gradient, factor * self.hessian)

    def after(self, step: np.ndarray) -> float:
        return self.value + self.gradient @ step + step @ self.hessian @ step / 2


@dataclass(frozen=True)
class Losses:
    """Mean logistic losses: trusted as positive, trusted as negative, all documents as negative."""

    trusted_good: Risk
    trusted_bad: Risk
    unlabelled_bad: Risk


def _sum_partition_losses(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's row count and summed loss, gradient and Hessian per `Losses` field."""
    sums = np.zeros((3, 2 + _NUM_WEIGHTS + _NUM_WEIGHTS**2))
    for batch in batches:
        features = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
        features = np.column_stack([features, np.ones(len(features))])
        trusted_features = features[batch["trusted"].to_numpy(zero_copy_only=False)]
        for acc, signed_features in zip(
            sums, (-trusted_features, trusted_features, features)
        ):
            margins = signed_features @ weights
            losses = np.logaddexp(0, margins)
            probs = np.exp(margins - losses)
            hessian = signed_features.T * (probs * (1 - probs)) @ signed_features
            acc += [
                len(signed_features),
                losses.sum(),
                *(probs @ signed_features),
                *hessian.ravel(),
            ]
    yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})


def _compute_losses(examples: DataFrame, weights: np.ndarray) -> Losses:
    partial_sums = examples.mapInArrow(
        partial(_sum_partition_losses, weights), "cell long, total double"
    )
    sums = np.array(
        [
            total
            for _, total in sorted(partial_sums.groupBy("cell").sum("total").collect())
        ]
    )
    means = [row[1:] / row[0] for row in sums.reshape(3, -1)]
    return Losses(
        *(
            Risk(
                row[0],
                row[1 : 1 + _NUM_WEIGHTS],
                row[1 + _NUM_WEIGHTS :].reshape(_NUM_WEIGHTS, -1),
            )
            for row in means
        )
    )


def _minimax_step(risk_a: Risk, risk_b: Risk) -> np.ndarray:
    """Return the Newton step minimising the larger risk, by bisection on their convex combination."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        alpha = (low + high) / 2
        combined = (1 - alpha) * risk_a + alpha * risk_b
        step = -np.linalg.solve(combined.hessian, combined.gradient)
        low, high = (
            (alpha, high) if risk_b.after(step) > risk_a.after(step) else (low, alpha)
        )
    return step


def _minimize_max_risk(
    examples: DataFrame,
    risk_fn: Callable[[Losses], tuple[Risk, Risk]],
    config: TrainingConfig,
) -> tuple[float, ...]:
    """Return the weights minimising the maximum of two convex risks, using damped Newton steps."""
    weights, step, best_value, ridge = (
        np.zeros(_NUM_WEIGHTS),
        np.zeros(_NUM_WEIGHTS),
        math.inf,
        None,
    )
    for _ in range(config.max_passes):
        trial_weights = weights + step
        losses = _compute_losses(examples, trial_weights)
        if ridge is None:
            # At zero weights the Hessian is a quarter of the features' second moments.
            moments = 4 * losses.unlabelled_bad.hessian
            variances = np.maximum(moments.diagonal() - moments[-1] ** 2, MIN_STDDEV**2)
            ridge = config.penalty * np.diag(variances)
        penalty = Risk(
            trial_weights @ ridge @ trial_weights / 2, ridge @ trial_weights, ridge
        )
        penalized_risks = [risk + penalty for risk in risk_fn(losses)]
        if (value := max(risk.value for risk in penalized_risks)) >= best_value:
            step /= 2
            continue
        weights, best_value, step = (
            trial_weights,
            value,
            _minimax_step(*penalized_risks),
        )
        if (
            best_value - max(risk.after(step) for risk in penalized_risks)
            < config.tolerance
        ):
            break
    else:
        warnings.warn(
            f"the risk was still falling after {config.max_passes} passes", stacklevel=2
        )
    return tuple(weights.tolist())


def non_negative_risk(prior: float, losses: Losses) -> tuple[Risk, Risk]:
    """Return the positive-only and unbiased PU risks, whose maximum is the non-negative risk."""
    positive_risk = prior * losses.trusted_good
    return (
        positive_risk,
        positive_risk + losses.unlabelled_bad + -prior * losses.trusted_bad,
    )


def _trusted_vs_unlabelled_risks(losses: Losses) -> tuple[Risk, Risk]:
    return (0.5 * (losses.trusted_good + losses.unlabelled_bad),) * 2


def estimate_prior(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> float:
    """Estimate the class prior, the fraction of all documents that are high quality.

    An initial model is trained to separate trusted from unlabelled documents. Above some score
    threshold nearly all documents are positive, so the prior is the ratio of the unlabelled fraction
    to the trusted fraction above it. The threshold is chosen to minimise a 90% upper confidence
    bound on that ratio.
    """
    ranker = QualityModel(
        _minimize_max_risk(examples, _trusted_vs_unlabelled_risks, config), 0.5
    )
    bins = examples.groupBy(F.floor(ranker.score(F.col("features")) * SCORE_BINS))
    counts = np.array(
        sorted(bins.agg(F.count("*"), F.count_if("trusted")).collect(), reverse=True)
    )
    tail_counts = np.cumsum(counts[:, 1:], axis=0)
    unlabelled_frac, trusted_frac = (
        tail_counts[tail_counts[:, 1] > 0] / tail_counts[-1]
    ).T
    error_bound = np.sqrt(math.log(4 / 0.1) / (2 * tail_counts[-1])).sum()
    best_bin = np.argmin((unlabelled_frac + error_bound) / trusted_frac)
    return float(unlabelled_frac[best_bin] / trusted_frac[best_bin])


def build_quality_examples(docs: DataFrame, trusted_docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `features`, and whether its ID is in `trusted_docs`."""
    trusted_ids = (
        trusted_docs.select("doc_id", F.lit(True).alias("trusted"))
        .distinct()
        .hint("rebalance")
    )
    examples = docs.select("doc_id", text_features().alias("features")).join(
        trusted_ids, "doc_id", "left"
    )
    return materialize(examples.fillna({"trusted": False}))


def fit_quality_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model to `build_quality_examples` output. With no trusted rows, it always scores 0.5."""
    n_rows, n_trusted = examples.agg(F.count("*"), F.count_if("trusted")).first()
    if not n_trusted:
        return QualityModel((0.0,) * _NUM_WEIGHTS, 0.5)
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    examples = examples.select("features", "trusted").coalesce(
        max(parallelism, n_rows // ROWS_PER_TASK)
    )
    # The risk has no minimum at a prior of 1, so cap the prior just below 1.
    prior = min(
        config.prior or estimate_prior(examples, config), (n_rows + 1) / (n_rows + 2)
    )
    return QualityModel(
        _minimize_max_risk(examples, partial(non_negative_risk, prior), config), prior
    )


def predict_quality(features: Column, model: QualityModel, threshold: float) -> Column:
    """Return a struct of `score` in [0, 1] and `predicted`, which is 1 if `score >= threshold`."""
    return let(
        model.score(features),
        lambda score: F.struct(
            score.alias("score"), (score >= threshold).cast("int").alias("predicted")
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` and `predicted` columns, computed only from each document's full `text`.

    Duplicate rows and identical texts get the same score, and null text is scored as empty. During
    training, every row counts as unlabelled, and a null ID is never trusted.
    """
    return flatten_struct(docs, predict_quality(text_features(), model, threshold))
