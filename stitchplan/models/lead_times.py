"""Promised vendor lead times, measured in calendar days from order date to schedule date."""

import math

from pyspark.sql import DataFrame, SparkSession

from stitchplan.functions.dates import calendar_days_between, month_start_before
from stitchplan.functions.expressions import literal, named_exprs
from stitchplan.models.effects import with_estimate
from stitchplan.sources.erp import Erp, Source, open_erp

# Longer or negative lead times come from placeholder dates or data entry errors.
_MAX_LEAD_DAYS = 365
_DEFAULT_LEAD_DAYS = 45


def approx_lead_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the p50, p90 and p99 lead times for each vendor.

    A histogram with one bin per day summarizes any number of orders in at most 366 rows per
    vendor. It is smaller than a quantile sketch and gives exact results.
    """
    quantile_exprs = {
        f"p{percentile}": f"min(IF(up_to * 100 >= order_count * {percentile}, lead_days, NULL))"
        for percentile in (50, 90, 99)
    }
    return (
        _with_lead_days(open_erp(spark, source))
        .filter("lead_days IS NOT NULL")
        .groupBy("vendor_id", "lead_days")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY vendor_id ORDER BY lead_days) AS up_to",
            "sum(count) OVER (PARTITION BY vendor_id) AS order_count",
        )
        .groupBy("vendor_id", "order_count")
        .agg(*named_exprs(**quantile_exprs))
    )


def lead_time_model(
    spark: SparkSession, source: Source, holdout_months: int = 2
) -> DataFrame:
    """Predict lead times for recent orders and for orders without a valid lead time.

    Lead time is modeled as a vendor baseline multiplied by a purchase type factor. The current
    month and the preceding ``holdout_months`` are excluded from training, so their ``actual_days``
    can be used to evaluate the predictions.
    """
    erp = open_erp(spark, source)
    orders = _with_lead_days(erp)
    train_cutoff = month_start_before(erp.rules.as_of, holdout_months)
    train_filter = f"lead_days IS NOT NULL AND order_date < {literal(train_cutoff)}"
    return with_estimate(
        orders.filter(f"NOT ({train_filter})"),
        orders.filter(train_filter),
        features=["vendor_id", "purchase_type_id"],
        label="log1p(lead_days)",
        default=math.log1p(_DEFAULT_LEAD_DAYS),
    ).selectExpr(
        "purchase_id",
        "lead_days AS actual_days",
        f"least(greatest(expm1(estimate), 0), {_MAX_LEAD_DAYS}) AS predicted_days",
    )


def _with_lead_days(erp: Erp) -> DataFrame:
    days = calendar_days_between("order_date", "schedule_date")
    valid_days = f"IF({days} BETWEEN 0 AND {_MAX_LEAD_DAYS}, {days}, NULL)"
    return erp["purchase_orders"].selectExpr("*", f"{valid_days} AS lead_days")
