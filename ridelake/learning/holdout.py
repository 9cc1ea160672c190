"""Time-based train/holdout split and model evaluation."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ridelake.sources.tables import Warehouse

logger = logging.getLogger(__name__)

# Models are trained on trips before the last operating year and evaluated on the rest.
HOLDOUT_FROM = datetime(2019, 6, 1)


def started_before(cutoff: datetime) -> str:
    """Return a SQL predicate for trips starting before ``cutoff``; false for a null start time."""
    return f"coalesce(start_time < TIMESTAMP_NTZ '{cutoff}', false)"


@dataclass(frozen=True)
class Predictions:
    """Model predictions, with SQL aggregates that evaluate the model and a naive baseline."""

    rows: DataFrame
    measure: str
    model_score: str
    baseline_score: str

    def quality(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the ``measure`` name and its ``model`` and ``baseline`` values."""
        return predictions.selectExpr(
            f"'{self.measure}' AS measure",
            f"double({self.model_score}) AS model",
            f"double({self.baseline_score}) AS baseline",
        )

    def publish(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Write the predictions to ``name``, then write the metrics to ``<name>_quality`` and log them."""
        predictions = warehouse.materialize(self.rows, name)
        metrics = warehouse.materialize(self.quality(predictions), f"{name}_quality")
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "%s: %s of the model %s, of the baseline %s", name, *metrics.first()
            )
        return predictions
