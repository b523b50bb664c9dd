"""Which code names the extracts end up with, to check a new or renumbered code list by."""

from pyspark.sql import DataFrame

from stitchplan.extracts.orders import mo_line_extract
from stitchplan.extracts.purchases import purchase_order_extract
from stitchplan.extracts.stock import inventory_extract
from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.sources.erp import Erp

_CODED_COLUMNS = {
    inventory_extract: ("category", "sub_category"),
    purchase_order_extract: (
        "category",
        "sub_category",
        "po_status",
        "purchase_type_name",
    ),
    mo_line_extract: ("category", "sub_category", "status_name_mo", "type_mo"),
}


def count_code_usage(erp: Erp) -> DataFrame:
    """For each extract and coded column, the number of rows under each name. Null is a name too."""

    def names(extract, columns: tuple[str, ...]) -> DataFrame:
        rows = extract(erp.spark, erp).unpivot(
            [], list(columns), "column_name", "code_name"
        )
        return rows.selectExpr(f"'{extract.__name__}' AS extract_name", "*")

    found = union_by_name(*(names(*entry) for entry in _CODED_COLUMNS.items()))
    return found.groupBy(*found.columns).agg(*named_exprs(row_count="count(*)"))
