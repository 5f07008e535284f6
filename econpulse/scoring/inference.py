"""Batch inference over a text column. Only that column is sent to the Python workers."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from econpulse.functions.sentiment import net_sentiment, top_label
from econpulse.scoring.classifiers import Classifier, ClassifierFactory
from econpulse.session import cache_per_worker

BATCH_SIZE = 128

_RESULT_SCHEMA = "predictions array<struct<label: string, score: double>>, error string"
_PREDICTION_ARROW_TYPE = pa.struct([("label", pa.string()), ("score", pa.float64())])
_RESULT_ARROW_TYPE = pa.struct(
    [("predictions", pa.list_(_PREDICTION_ARROW_TYPE)), ("error", pa.string())]
)


def _classify_batch(
    classifier: Classifier, texts: list[str], keep_going: bool
) -> list[tuple]:
    try:
        predictions = classifier(texts)
        if len(predictions) != len(texts):
            raise ValueError(
                f"the classifier gave {len(predictions)} answers for {len(texts)} texts"
            )
        return [
            ([(label, float(p)) for label, p in probs.items()], None)
            for probs in predictions
        ]
    except Exception as error:
        if not keep_going:
            raise
        return [(None, f"{type(error).__name__}: {error}")] * len(texts)


def score_articles(
    articles: DataFrame,
    make_classifier: ClassifierFactory,
    batch_size: int = BATCH_SIZE,
    keep_going: bool = False,
) -> DataFrame:
    """Replace `model_text` with `sentiment_score` and `sentiment_label`. Supports streaming input.

    The classifier is created once per Python worker and receives at most `batch_size` texts per
    call. A classifier error fails the job unless `keep_going` is set, in which case the rows of the
    failed batch get a null score and the message is recorded in an `error` column.
    """
    get_classifier = cache_per_worker(articles.sparkSession, make_classifier)

    @F.arrow_udf(_RESULT_SCHEMA)
    def classify(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = get_classifier()
        for arrow_batch in arrow_batches:
            results = []
            for texts in batched(arrow_batch.to_pylist(), batch_size):
                results += _classify_batch(classifier, list(texts), keep_going)
            yield pa.array(results, _RESULT_ARROW_TYPE)

    # Mark the UDF non-deterministic so the optimizer never evaluates the model twice for a row.
    classified = articles.withColumn(
        "outcome", classify.asNondeterministic()("model_text")
    )
    return classified.select(
        *[name for name in articles.columns if name != "model_text"],
        net_sentiment("outcome.predictions").alias("sentiment_score"),
        top_label("outcome.predictions").alias("sentiment_label"),
        *(["outcome.error"] if keep_going else []),
    )
