"""Score logs: predictions of saved models as delivered to a log.

Deliveries can repeat (identical rows sharing a ``score_id``) and arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGRESSOR = "tree_regressor"


def scoring_events(log: DataFrame, *columns: str) -> DataFrame:
    """Each scoring event once, projected to ``columns`` (plus score_id).

    Repeated deliveries of an event are identical rows, so the distinct
    projected rows are exactly the events. Projecting first keeps the shuffle
    narrow, and a plain distinct runs as a hash aggregation with map-side
    combining (keeping "any copy per score_id" would need a sort-based one).
    The shuffle hashes on every projected column, score_id among them, so it
    stays even when one image dominates the log.
    """
    cols = list(dict.fromkeys(["score_id", *columns])) if columns else log.columns
    return log.select(*cols).distinct()


def classifier_rows(events: DataFrame, splits=("train", "test")) -> DataFrame:
    """Classifier predictions with a known truth on the given splits."""
    return events.where(
        (F.col("model") != REGRESSOR) & F.col("split").isin(*splits)
        & F.col("label").isNotNull() & F.col("prediction").isNotNull())


def event_day(col: str = "event_time"):
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))
