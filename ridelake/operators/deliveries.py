"""Redelivered files. Each delivery is a complete file, and the latest replaces all its rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.operators.stacking import union_by_name
from ridelake.operators.tuning import broadcast_if_small
from ridelake.runtime.scratch import checkpoint_dataframe


def latest_deliveries(redeliveries: DataFrame) -> DataFrame:
    """Return the latest ``delivered_at`` for each ``file_name``."""
    return redeliveries.groupBy("file_name").agg(
        expr("max(delivered_at) AS delivered_at")
    )


def apply_redeliveries(raw: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Replace each redelivered file's staged rows with its latest delivery, without saving them."""
    latest = broadcast_if_small(checkpoint_dataframe(latest_deliveries(redeliveries)))
    unchanged = raw.join(latest, "file_name", "left_anti")
    return union_by_name(
        [unchanged, redeliveries.join(latest, latest.columns, "left_semi")]
    )
