"""Reconcile goods receipts with the received quantities on purchase lines."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.functions.dates import day
from stitchplan.functions.expressions import named_exprs
from stitchplan.functions.quantities import total, sum_quantity
from stitchplan.sources.erp import Source, open_erp
from stitchplan.sources.schemas import RECEIPTS

_FINDING = """
    CASE
        WHEN booked IS NULL THEN 'unknown_line'
        WHEN difference < 0 THEN 'receipts_missing'
        WHEN difference <= repeated THEN 'posted_twice'
        ELSE 'receipts_in_excess'
    END
"""


def receipt_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find and classify purchase lines whose goods receipts don't sum to their received quantity.

    Open supply uses the line's ``booked`` quantity, while on-time delivery and stock age use the
    ``posted`` receipts, so a ``difference`` means one of them is wrong. All receipts are included,
    regardless of date. Receipts with the same line, day and quantity count as duplicates
    (``repeated``) after the first, unless reversed that day; undated receipts are grouped as one
    day. Orphaned receipts, whose line doesn't exist, are always reported.
    """
    erp = open_erp(spark, source).require("purchase_details", RECEIPTS)
    postings = (
        erp[RECEIPTS]
        .groupBy(
            "purchase_detail_id",
            *named_exprs(day=day("received_at"), size="abs(quantity)"),
        )
        .agg(*named_exprs(net=sum_quantity("quantity")))
        .groupBy("purchase_detail_id")
        .agg(
            *named_exprs(
                posted=sum_quantity("net"),
                repeated=sum_quantity("net - size", "net > size"),
            )
        )
    )
    return (
        erp["purchase_details"]
        .join(postings, "purchase_detail_id", "full")
        .selectExpr(
            "purchase_detail_id",
            "purchase_id",
            "raw_material_id",
            f"{total('quantity_received')} AS booked",
            f"{total('coalesce(posted, 0)')} AS posted",
            f"{total('coalesce(repeated, 0)')} AS repeated",
        )
        .selectExpr("*", f"{total('posted - coalesce(booked, 0)')} AS difference")
        .filter("difference <> 0 OR booked IS NULL")
        .selectExpr("*", f"{_FINDING} AS finding")
    )
