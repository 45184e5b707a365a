"""Validation of scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from moodmill.functions.text import is_blank

STATUS_ACCEPTED = 200
STATUS_REJECTED = 422


def with_status(requests_df: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason``: a missing or blank text is rejected, anything else is accepted."""
    reason = when(col("text").isNull(), "missing").when(is_blank(col("text")), "blank")
    return requests_df.withColumns(
        {
            "status": when(reason.isNull(), STATUS_ACCEPTED).otherwise(STATUS_REJECTED),
            "reason": reason,
        }
    )


def get_accepted_requests(deliveries_df: DataFrame) -> DataFrame:
    """Return the requests with non-blank text, deduplicated by ``request_id``."""
    return deliveries_df.filter(~is_blank(col("text"))).dropDuplicates(["request_id"])


def validate(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate identical requests and add ``n_deliveries``, ``status`` and ``reason``."""
    return with_status(
        deliveries_df.groupBy(*deliveries_df.columns).agg(
            count("*").alias("n_deliveries")
        )
    )
