"""Joins that Spark does not support natively or cannot parallelize on its own."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stitchplan.functions.expressions import union_by_name
from stitchplan.functions.quantities import total
from stitchplan.operators.groups import Groups
from stitchplan.storage.scratch import stored


def left_join_skewed(left: DataFrame, right: Groups, join_keys: list[str]) -> DataFrame:
    """Left-join to a right side that may be skewed on the join keys.

    Spark can split skewed partitions on either side of an inner join, but only on the left side
    of a left join.
    """
    if not right.skewed:
        return left.join(right.rows, join_keys, "left")
    left = stored(left)
    unmatched = left.join(
        stored(right.rows.select(join_keys).distinct()), join_keys, "anti"
    )
    return union_by_name(left.join(right.rows, join_keys), unmatched)


def join_as_of(
    left: Groups,
    right: Groups,
    *,
    left_at: str,
    right_at: str,
    tie_break: str,
    columns: Sequence[str],
    inclusive: bool,
) -> DataFrame:
    """Join each left row to the ``columns`` of the latest preceding right row in its group.

    This as-of join uses a single sorted pass over both sides instead of an inequality join. The
    inputs may be read more than once, so they should be materialized DataFrames or simple views
    of them.

    Args:
        left_at, right_at: Each side's position on a common axis, such as time. Must not be null.
        tie_break: Orders right rows at the same position. The highest value counts as the latest.
        columns: Right-side columns to add. They are null when there is no preceding row.
        inclusive: Whether a right row at exactly the same position as a left row can match.
    """
    left_df = left.rows.selectExpr("*", f"{left_at} AS _at", f"{inclusive} AS _after")
    right_df = right.rows.selectExpr(
        *right.keys,
        f"{right_at} AS _at",
        f"{not inclusive} AS _after",
        f"{tie_break} AS _tie",
        f"struct({right_at} AS _at, {tie_break} AS _tie, {', '.join(columns)}) AS _mark",
    )
    return (
        left.holding(left_df)
        .union(right.holding(right_df))
        .spread_scan("_at", "_after", "_tie")
        .running(_latest="max(_mark)")
        .rows.filter("_mark IS NULL")
        .selectExpr(*left.rows.columns, *(f"_latest.{column}" for column in columns))
    )


def join_overlapping_intervals(
    left: Groups, right: Groups, of_left: Sequence[str], of_right: Sequence[str]
) -> DataFrame:
    """Join rows in the same group whose quantity intervals overlap, adding the ``overlap`` length.

    Each interval has a positive ``size`` and ends at ``stop``. Intervals on the same side must be
    disjoint. Every overlap begins at the start of one of its two intervals, so a single sorted pass
    finds them all. Both inputs should be materialized DataFrames or simple views of them.
    """

    def get_interval_starts(side: Groups, alias: str, columns: Sequence[str]) -> Groups:
        struct_expr = f"struct(stop, {', '.join(columns)}) AS {alias}"
        return side.holding(
            side.rows.selectExpr(
                *side.keys, f"{total('stop - size')} AS _at", struct_expr
            )
        )

    return (
        get_interval_starts(left, "_left", of_left)
        .union(get_interval_starts(right, "_right", of_right))
        .spread_scan("_at", "_left IS NULL")
        .running(_open_left="max(_left)", _open_right="max(_right)")
        .rows.filter("_open_left.stop > _at AND _open_right.stop > _at")
        .selectExpr(
            *left.keys,
            *(f"_open_left.{column}" for column in of_left),
            *(f"_open_right.{column}" for column in of_right),
            "least(_open_left.stop, _open_right.stop) - _at AS overlap",
        )
    )
