"""Derive scores and display text from classifier predictions, `array<struct<label, score>>`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from econpulse.functions import ColumnOrName, as_column
from econpulse.functions.numbers import three_decimals
from econpulse.functions.text import null_if_empty

EM_DASH = "\N{EM DASH}"


def _lookup_by_key(values: Column, keys: Column, key: Column | str) -> Column:
    """Return the element of `values` at the index of the first occurrence of `key` in `keys`."""
    return F.get(values, (F.array_position(keys, key) - 1).cast("int"))


def label_probability(predictions: ColumnOrName, label: str) -> Column:
    """Return the probability of `label`, or 0 if it is missing from the predictions."""
    predictions = as_column(predictions)
    return F.coalesce(
        _lookup_by_key(predictions["score"], predictions["label"], label), F.lit(0.0)
    )


def net_sentiment(predictions: ColumnOrName) -> Column:
    """Return P(positive) minus P(negative), in the range -1 to 1."""
    return label_probability(predictions, "positive") - label_probability(
        predictions, "negative"
    )


def top_label(predictions: ColumnOrName) -> Column:
    """Return the highest-scoring label, or the first such label on a tie."""
    predictions = as_column(predictions)
    scores = predictions["score"]
    return _lookup_by_key(predictions["label"], scores, F.array_max(scores))


def feed_labels(
    date_col: ColumnOrName,
    source: ColumnOrName,
    label: ColumnOrName,
    score: ColumnOrName,
) -> Column:
    """A struct of a feed row's display text: `05 Jan 2020`, the source and `neutral (0.123)`."""

    def dash_if_empty(text: ColumnOrName) -> Column:
        return F.coalesce(null_if_empty(text), F.lit(EM_DASH))

    score_text = F.concat(F.lit("("), three_decimals(score), F.lit(")"))
    return F.struct(
        F.date_format(date_col, "dd MMM yyyy").alias("date_label"),
        dash_if_empty(source).alias("source_label"),
        F.concat_ws(" ", dash_if_empty(label), score_text).alias("sentiment_text"),
    )
