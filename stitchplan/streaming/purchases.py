"""Update purchase totals and delivery schedules incrementally."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from stitchplan.functions.expressions import literal, named_exprs, union_by_name
from stitchplan.functions.quantities import TOTAL, sum_quantity
from stitchplan.rules import VOID
from stitchplan.sources.erp import Source, open_erp
from stitchplan.storage.keyed_table import DELETED
from stitchplan.storage.scratch import stored
from stitchplan.streaming.feed import Feed, StreamingJob

# Spark aligns windows to 1970-01-01, a Thursday.
_SUNDAY_WINDOW_OFFSET = "3 days"

_PERIOD_SCHEMA = (
    f"vendor_id bigint, period_start timestamp_ntz, order_count bigint, amount {TOTAL}"
)
_DELIVERY_DATE_SCHEMA = "po_delivery_id bigint, date timestamp_ntz"
_DELIVERY_QUANTITY_SCHEMA = f"""
    po_delivery_id bigint, purchase_detail_id bigint, delivery_count bigint, quantity {TOTAL}
"""
_SCHEDULE_SCHEMA = f"""
    purchase_detail_id bigint, delivery_count bigint,
    due {TOTAL}, upcoming {TOTAL}, undated {TOTAL}, next_date timestamp_ntz
"""


def stream_rolling_purchases(
    spark: SparkSession, source: Source, feed: Feed = Feed()
) -> DataFrame:
    """Aggregate order count and amount per vendor over four-week windows starting each Sunday.

    A backdated order updates every stored window that it falls into, regardless of age.
    """
    job = StreamingJob(open_erp(spark, source), feed)
    periods = job.table("periods", _PERIOD_SCHEMA, "vendor_id", "period_start")
    totals_df = (
        job.read("purchase_orders")
        .filter(f"status_id <> {VOID}")
        .groupBy(
            "vendor_id",
            window("order_date", "28 days", "7 days", _SUNDAY_WINDOW_OFFSET),
        )
        .agg(*named_exprs(order_count="count(*)", amount=sum_quantity("sub_total")))
        .selectExpr(
            "vendor_id", "window.start AS period_start", "order_count", "amount"
        )
    )
    job.run(totals_df, "update", periods.apply)
    return periods.read()


def stream_delivery_progress(
    spark: SparkSession, source: Source, feed: Feed = Feed()
) -> DataFrame:
    """Maintain due, upcoming and undated quantities per purchase line from two streams.

    A stream-stream join without a watermark would keep unbounded state and send all rows for a
    delivery to one task. Instead, the streams are unioned and joined per micro-batch: quantities
    are pre-aggregated and buffered only until the matching delivery record arrives.
    """
    erp = open_erp(spark, source)
    job = StreamingJob(erp, feed)
    key_columns = ["po_delivery_id", "purchase_detail_id"]
    dates = job.table("dates", _DELIVERY_DATE_SCHEMA, "po_delivery_id")
    unmatched = job.table("waiting", _DELIVERY_QUANTITY_SCHEMA, *key_columns)
    schedules = job.table("schedules", _SCHEDULE_SCHEMA, "purchase_detail_id")
    stream_df = union_by_name(
        job.read("po_deliveries").selectExpr("*", "scheduled_delivery_date AS date"),
        job.read("po_delivery_details")
        .filter("delivery_quantity > 0")
        .selectExpr(
            *key_columns, "1L AS delivery_count", "delivery_quantity AS quantity"
        ),
    )

    def join_deliveries(batch_df: DataFrame, batch_id: int) -> None:
        dates.apply(batch_df.filter("purchase_detail_id IS NULL"), batch_id)
        new_details_df = batch_df.filter("purchase_detail_id IS NOT NULL")
        agg_exprs = named_exprs(
            delivery_count="sum(delivery_count)",
            quantity=sum_quantity("quantity"),
            waited="bool_or(waited)",
        )
        quantities_df = union_by_name(
            unmatched.read(matching=batch_df).selectExpr("*", "true AS waited"),
            new_details_df,
        )
        dates_df = dates.read(matching=batch_df).selectExpr("*", "true AS known")
        joined_df = stored(
            quantities_df.groupBy(key_columns)
            .agg(*agg_exprs)
            .join(dates_df, "po_delivery_id", "left")
        )
        # Update the unmatched quantities last, so that a replay sees their previous state.
        matched_df = joined_df.filter("known")
        schedules.apply(
            _update_schedules(
                schedules.read(matching=matched_df), matched_df, erp.rules.as_of
            ),
            batch_id,
        )
        changes_df = joined_df.filter("waited OR known IS NULL")
        unmatched.apply(
            changes_df.selectExpr("*", f"known IS TRUE AS {DELETED}"), batch_id
        )

    job.run(stream_df, "append", join_deliveries)
    return schedules.read()


def _update_schedules(
    schedules_df: DataFrame, deliveries_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Merge newly matched delivery quantities and dates into each purchase line's schedule."""
    as_of_sql = literal(as_of)
    increments_df = deliveries_df.selectExpr(
        "purchase_detail_id",
        "delivery_count",
        f"IF(date < {as_of_sql}, quantity, 0) AS due",
        f"IF(date >= {as_of_sql}, quantity, 0) AS upcoming",
        "IF(date IS NULL, quantity, 0) AS undated",
        f"IF(date >= {as_of_sql}, date, NULL) AS next_date",
    )
    agg_exprs = named_exprs(
        delivery_count="sum(delivery_count)",
        **{column: sum_quantity(column) for column in ("due", "upcoming", "undated")},
        next_date="min(next_date)",
    )
    return (
        union_by_name(schedules_df, increments_df)
        .groupBy("purchase_detail_id")
        .agg(*agg_exprs)
    )
