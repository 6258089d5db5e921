"""Reusable DataFrame building blocks."""

from tallyspark.operators.dedup import distinct_rows, distinct_wide_rows, latest_per_key
from tallyspark.operators.frequency import (
    counts_by,
    frequency,
    keep_largest,
    keep_largest_per_group,
    modes,
    most_frequent_value,
    share,
    top_k,
    two_way_counts,
)
from tallyspark.operators.joins import join_suffixed, side_by_side
from tallyspark.operators.profile import column_listing, null_counts, row_count, shape
from tallyspark.operators.quality import conversion_losses, convert_or_quarantine
from tallyspark.operators.windows import previous_max, running_total, trailing_days

__all__ = [
    "column_listing",
    "conversion_losses",
    "convert_or_quarantine",
    "counts_by",
    "distinct_rows",
    "distinct_wide_rows",
    "frequency",
    "join_suffixed",
    "keep_largest",
    "keep_largest_per_group",
    "latest_per_key",
    "modes",
    "most_frequent_value",
    "null_counts",
    "previous_max",
    "row_count",
    "running_total",
    "shape",
    "share",
    "side_by_side",
    "top_k",
    "trailing_days",
    "two_way_counts",
]
