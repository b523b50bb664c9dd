"""Extract open deliveries, queued per material in consumption order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.projection import projected
from stitchplan.extracts.purchases import (
    LISTING_ORDER,
    PURCHASE_TABLES,
    materialize_purchases,
)
from stitchplan.functions.expressions import nulls_last
from stitchplan.functions.quantities import total
from stitchplan.operators.groups import Groups
from stitchplan.rules import Rules
from stitchplan.sources.erp import Erp, Source, open_erp


def open_supply(spark: SparkSession, source: Source) -> DataFrame:
    """Return open scheduled and projected deliveries, numbered by expected arrival date."""
    erp = open_erp(spark, source).require(*PURCHASE_TABLES)
    return build_supply_queue(get_open_deliveries(erp)).rows.selectExpr(
        "raw_material_id",
        "supply_no",
        "purchase_detail_id",
        "po",
        "delivery",
        "eta",
        "status",
        "projected",
        "vendor",
        "agent",
        "supply_warehouse AS warehouse",
        "unit_price",
    )


def get_open_deliveries(erp: Erp) -> Groups:
    """Apply :func:`project_open_deliveries` to the ERP's purchase rows, grouped by material."""
    return project_open_deliveries(materialize_purchases(erp), erp.rules)


def project_open_deliveries(
    purchases: Groups, rules: Rules, sort_keys: Sequence[str] = LISTING_ORDER
) -> Groups:
    """Return the rows still open after projection, including late and negative deliveries."""
    open_deliveries = projected(purchases, rules, sort_keys).rows.filter(
        "after.status <> 'Complete'"
    )
    return purchases.holding(
        open_deliveries.selectExpr(
            "raw_material_id",
            "purchase_detail_id",
            "after.*",
            "action <> 'kept' AS projected",
            "vendor",
            "agent",
            "warehouse AS supply_warehouse",
            "unit_price",
            f"struct({', '.join(sort_keys)}, slot) AS listed",
        )
    )


def build_supply_queue(deliveries: Groups) -> Groups:
    """Number open deliveries by ``eta`` and compute the cumulative supply per material.

    ``supplied`` is the running total of deliveries, including the current row. ``reached_at`` is
    the maximum running total before the row: the row is consumed once demand exceeds that amount.
    It differs from the previous row's ``supplied`` only after a negative delivery.
    """
    return deliveries.holding(
        deliveries.scan(*nulls_last("eta"), "listed")
        .running(supply_no="count(*)", supplied="sum(delivery)")
        .running(reached_at=f"max({total('supplied - delivery')})")
        .rows.drop("listed")
    )
