"""Proportions and histograms over pre-aggregated rows."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def share_of_group(value_col: str, *group_cols: str) -> Column:
    """Return each row's value as a fraction of its group total. Groups must be small, as they are in reports."""
    return F.try_divide(
        value_col, F.sum(value_col).over(Window.partitionBy(*group_cols))
    )


def histogram(bin_col: str, value_col: str, num_bins: int) -> Column:
    """Aggregate bin values into a dense array. Expects at most one row per bin and ignores null bins."""
    entries = (
        f"collect_list(if({bin_col} IS NULL, NULL, struct({bin_col}, {value_col})))"
    )
    fill_bins = f"amounts -> transform(sequence(0, {num_bins - 1}), bin -> coalesce(amounts[bin], 0))"
    # The single-element array binds the map to a lambda variable, so it is built once rather than once per bin.
    return F.expr(f"transform(array(map_from_entries({entries})), {fill_bins})[0]")
