"""Risk models for late deliveries and material overconsumption."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.lookups import CATALOG_TABLES, filter_planned_materials
from stitchplan.extracts.orders import OPEN_DEMAND, repartition_for_order_join
from stitchplan.extracts.purchases import SCHEDULE_TABLES, get_delivery_states
from stitchplan.functions.dates import month_start_before
from stitchplan.functions.expressions import literal, named_exprs
from stitchplan.models.effects import with_risk
from stitchplan.operators.groups import Groups
from stitchplan.rules import COMPLETE, VOID
from stitchplan.sources.erp import Erp, Source, open_erp
from stitchplan.storage.scratch import stored


def late_delivery_model(
    spark: SparkSession, source: Source, holdout_days: int = 16
) -> DataFrame:
    """Predict the probability that each upcoming or recent delivery is late.

    The features are vendor, purchase type and the delivery's position in its line's schedule. The
    last ``holdout_days`` are excluded from training; ``is_late`` holds their actual outcome.
    """
    erp = open_erp(spark, source).require(*SCHEDULE_TABLES)
    features = ["vendor_id", "purchase_type_id", "schedule_quarter"]
    deliveries = stored(
        get_delivery_states(erp)
        .filter("scheduled > 0 AND scheduled_date IS NOT NULL")
        .selectExpr(
            "purchase_detail_id",
            "po_delivery_id",
            "scheduled_date",
            "vendor_id",
            "purchase_type_id",
            "int(least(4 * cumulative / ordered, 4)) AS schedule_quarter",
            "status = 'Late' AS late",
        )
        .distinct()
    )
    train_cutoff = erp.rules.as_of.date() - timedelta(holdout_days)
    train_filter = f"scheduled_date < {literal(train_cutoff)}"
    scoring_df = deliveries.filter(f"NOT {train_filter}")
    train_df = deliveries.filter(train_filter)
    return with_risk(scoring_df, train_df, features, "late").selectExpr(
        "purchase_detail_id",
        "po_delivery_id",
        f"IF(scheduled_date < {literal(erp.rules.as_of)}, late, NULL) AS is_late",
        "risk",
    )


def overconsumption_model(
    spark: SparkSession, source: Source, holdout_months: int = 2
) -> DataFrame:
    """Predict the probability that an order consumes more of a material than planned.

    The model is trained on completed orders due before the ``holdout_months``. The features are
    material subcategory, plant, order type and whether the material has multiple lines. All other
    orders are scored, and ``overconsumed`` holds the actual outcome for the completed ones.
    """
    erp = open_erp(spark, source).require(
        "raw_allocations", "manufacture_orders", *CATALOG_TABLES
    )
    features = ["sub_category_id", "warehouse_id", "mfg_order_type_id", "several_lines"]
    train_cutoff = month_start_before(erp.rules.as_of, holdout_months)
    train_filter = f"status_id = {COMPLETE} AND material_date < {literal(train_cutoff)}"
    examples = stored(
        repartition_for_order_join(_with_subcategories(erp), erp)
        .groupBy("manufacture_id", "raw_material_id", "sub_category_id")
        .agg(
            *named_exprs(
                exceeded=f"sum({OPEN_DEMAND}) < 0", several_lines="count(*) > 1"
            )
        )
        .join(
            erp["manufacture_orders"].filter(f"status_id <> {VOID}"), "manufacture_id"
        )
        .selectExpr(
            "manufacture_id",
            "raw_material_id",
            *features,
            f"IF(status_id = {COMPLETE}, exceeded, NULL) AS overconsumed",
            f"({train_filter}) IS TRUE AS in_training",
        )
    )
    scoring_df = examples.filter("NOT in_training")
    train_df = examples.filter("in_training")
    return with_risk(scoring_df, train_df, features, "overconsumed").select(
        "manufacture_id", "raw_material_id", "overconsumed", "risk"
    )


def _with_subcategories(erp: Erp) -> DataFrame:
    """Join allocations of planned materials to their subcategory, salting hot material keys."""
    catalog = filter_planned_materials(
        erp["raw_materials"].select("raw_material_id"), erp, "sub_category_id"
    )
    return (
        Groups.of(erp["raw_allocations"], "raw_material_id")
        .looked_up(catalog.selectExpr("*", "true AS planned"), "manufacture_id")
        .filter("planned")
    )
