"""Check the source tables for referential integrity errors and invalid values before a run."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.stock import COUNTER_SUM
from stitchplan.functions.dates import calendar_days_between
from stitchplan.functions.expressions import union_by_name
from stitchplan.session import run_concurrently
from stitchplan.sources.erp import Erp, Source, open_erp
from stitchplan.sources.schemas import SCHEMAS
from stitchplan.storage.scratch import new_scratch_path
from stitchplan.storage.versions import VersionStore


@dataclass(frozen=True)
class Check:
    """A validation rule: a SQL predicate that matches invalid rows, and any joins it requires."""

    fails: str
    prepare: Callable[[DataFrame, Erp], DataFrame] = lambda rows, erp: rows


def _build_foreign_key_check(table: str) -> Check:
    join_key = SCHEMAS[table].names[0]

    def join_parent_table(rows: DataFrame, erp: Erp) -> DataFrame:
        return rows.join(
            erp[table].selectExpr(join_key, f"true AS in_{table}"), join_key, "left"
        )

    return Check(f"in_{table} IS NULL", join_parent_table)


def _with_purchase_order_ids(rows: DataFrame, erp: Erp) -> DataFrame:
    deliveries = erp["po_deliveries"].selectExpr(
        "po_delivery_id", "purchase_id AS by_delivery"
    )
    details = erp["purchase_details"].selectExpr(
        "purchase_detail_id", "purchase_id AS by_detail"
    )
    return rows.join(deliveries, "po_delivery_id", "left").join(
        details, "purchase_detail_id", "left"
    )


CHECKS = {
    "raw_allocations": {
        "allocation_order": _build_foreign_key_check("manufacture_orders"),
        "allocation_material": _build_foreign_key_check("raw_materials"),
    },
    "stock_locations": {
        "stock_material": _build_foreign_key_check("raw_materials"),
        "stock_counters": Check(
            f"{COUNTER_SUM} IS NULL"
            " OR least(stock_on_hand, stock_ordered, stock_inspect, stock_rejected) < 0"
        ),
    },
    "raw_materials": {
        "material_component": _build_foreign_key_check("component_library")
    },
    "purchase_orders": {
        "schedule_before_order": Check(
            f"{calendar_days_between('order_date', 'schedule_date')} < 0"
        )
    },
    "purchase_details": {"detail_order": _build_foreign_key_check("purchase_orders")},
    "po_deliveries": {"delivery_order": _build_foreign_key_check("purchase_orders")},
    "po_delivery_details": {
        "delivery_link": Check(
            "(by_delivery = by_detail) IS NOT TRUE", _with_purchase_order_ids
        )
    },
}


def source_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the number of checked and failed rows for each validation rule.

    Invalid rows are quarantined in ``<output>/<table>`` with their ``broken_rules``.
    """
    erp = open_erp(spark, source)
    folder = output or new_scratch_path(spark, "quarantine")
    return union_by_name(
        *run_concurrently(
            spark, *(partial(_validate_table, erp, table, folder) for table in CHECKS)
        )
    )


def find_invalid_rows(erp: Erp, table: str) -> DataFrame:
    """Return the rows of a table that fail validation, with the names of their ``broken_rules``."""
    rows = erp[table]
    for check in CHECKS[table].values():
        rows = check.prepare(rows, erp)
    violation_exprs = (
        f"IF({check.fails}, '{rule}', NULL)" for rule, check in CHECKS[table].items()
    )
    return rows.filter(
        " OR ".join(check.fails for check in CHECKS[table].values())
    ).selectExpr(
        *SCHEMAS[table].names,
        f"array_compact(array({', '.join(violation_exprs)})) AS broken_rules",
    )


def _validate_table(erp: Erp, table: str, folder: str) -> DataFrame:
    quarantined_rows = VersionStore(erp.spark, f"{folder}/{table}").write(
        find_invalid_rows(erp, table)
    )
    row_count = erp[table].count()
    count_exprs = (
        f"struct('{rule}' AS rule, {row_count}L AS checked,"
        f" count_if(array_contains(broken_rules, '{rule}')) AS failed)"
        for rule in CHECKS[table]
    )
    return quarantined_rows.selectExpr(
        f"array({', '.join(count_exprs)}) AS rules"
    ).selectExpr("inline(rules)")
