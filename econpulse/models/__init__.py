"""Statistical and ML models: trends, a consensus index, forecasts, regimes and text models."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConvergenceCriteria:
    """Stopping criteria for an iterative fit: a change below `tolerance`, or `max_steps` reached."""

    tolerance: float = 1e-3
    max_steps: int = 200

    def check(self, model_name: str, steps: int) -> None:
        """Log a warning if the fit reached `max_steps`."""
        if steps >= self.max_steps:
            log.warning("the %s had not settled after %d steps", model_name, steps)


def count_training_examples(examples: DataFrame) -> int:
    """Return the number of training examples, raising `ValueError` if there are none."""
    num_examples = examples.count()
    if num_examples == 0:
        raise ValueError("there are no examples to train the model on")
    return num_examples
