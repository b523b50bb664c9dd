"""Detect purchase price outliers that may be data entry errors."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.operators.groups import Groups
from stitchplan.sources.erp import Source, open_erp


def price_outliers(
    spark: SparkSession, source: Source, factor: int = 3, min_prices: int = 5
) -> DataFrame:
    """Find purchase lines priced at least ``factor`` times above or below their material's median.

    The median is exact. It is computed by rank, so no task has to hold all prices of a material.
    """
    prices = (
        open_erp(spark, source)["purchase_details"]
        .filter("unit_price > 0")
        .selectExpr("purchase_detail_id", "raw_material_id", "unit_price")
    )
    middle_price_expr = "IF(abs(2 * place - price_count - 1) <= 1, unit_price, NULL)"
    return (
        Groups.of(prices, "raw_material_id")
        .scan("unit_price", "purchase_detail_id", rereadable=True)
        .running(place="count(*)")
        .totals(price_count="count(*)")
        .totals(
            lower_middle=f"min({middle_price_expr})",
            upper_middle=f"max({middle_price_expr})",
        )
        .derive(median="(lower_middle + upper_middle) * 0.5")
        .rows.filter(f"price_count >= {min_prices}")
        .filter(f"unit_price >= median * {factor} OR unit_price * {factor} <= median")
        .selectExpr(
            *prices.columns,
            "double(median) AS median_price",
            "double(unit_price) / double(median) AS ratio",
        )
    )
