"""Build the ledger of all draws and summarize it per order line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stitchplan.allocation.relay import IS_INSPECT, IS_TRANSFER
from stitchplan.extracts.orders import LINE_KEY
from stitchplan.functions.dates import format_timestamp
from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.operators.groups import Groups

_SOURCE = "coalesce(source, 'None')"
_ETA = f"coalesce({format_timestamp('eta')}, 'NaT')"

# Log entry format for a single draw. Planners and their spreadsheets depend on the exact text.
_LOG_PIECE = f"""
    CASE tier
        WHEN 'onhand' THEN ' 1.0_(OnHand: '
        WHEN 'inspect' THEN ' 1.0_(Inspect: '
        WHEN 'transfer_onhand' THEN ' 2.1_(WH: ' || {_SOURCE} || ', Delivery: '
        WHEN 'transfer_inspect' THEN ' 2.1_(WH Inspect: ' || {_SOURCE} || ', Delivery: '
        WHEN 'po' THEN ' 3.0_(PO: ' || {_SOURCE} || ', ETA: ' || {_ETA} || ', Delivery: '
    END || CAST(quantity AS string) || ') --> '
"""


def union_draws(stock_draws: DataFrame, purchase_draws: DataFrame) -> DataFrame:
    """Union stock and purchase draws. A line's draw order is ``supply_no``, then ``step_no``."""
    return union_by_name(
        stock_draws.selectExpr(
            *LINE_KEY, "step_no", "tier", "stock_row_id", "source", "quantity"
        ),
        purchase_draws.selectExpr(
            *LINE_KEY, "'po' AS tier", "supply_no", "po AS source", "eta", "quantity"
        ),
    )


def build_ledger(draws: DataFrame) -> DataFrame:
    """Number each line's draws from :func:`union_draws`, starting at 1."""
    window_spec = (
        f"PARTITION BY {', '.join(LINE_KEY)} ORDER BY supply_no NULLS FIRST, step_no"
    )
    return draws.selectExpr(
        *LINE_KEY,
        f"row_number() OVER ({window_spec}) AS step_no",
        "tier",
        "stock_row_id",
        "supply_no",
        "source",
        "eta",
        "quantity",
    )


def with_draw_summary(
    lines: Groups, draws: DataFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Add columns that summarize each line's draws for planners.

    * ``transferred``: whether another warehouse supplies stock; ``wh`` is the last one to do so;
    * ``inspect``: a warning that the line relies on stock under inspection;
    * ``delivery_balance``: the quantity of the last transfer or purchase draw;
    * ``log``: all draws as text.

    Lines are aggregated after a single shuffle, whose partitioning a join to orders can reuse. The
    log is therefore never shuffled, and other string columns are shuffled only once.

    Args:
        lines: Order lines grouped by ``serial_number``.
        extra_dfs: DataFrames with one row per line, whose columns are also added.
    """
    struct_inputs = {
        f"part_{index}": df for index, df in enumerate((lines.rows, *extra_dfs))
    }
    draw_rows = draws.select(
        *LINE_KEY, "supply_no", "step_no", "tier", "source", "eta", "quantity"
    )
    log_entries = "collect_list(IF(tier IS NULL, NULL, struct(turn, piece)))"
    summary_exprs = {
        "transferred": f"bool_or({IS_TRANSFER})",
        "wh": f"max_by(source, IF({IS_TRANSFER}, step_no, NULL))",
        "inspect": f"IF(bool_or({IS_INSPECT}), 'Inspect', NULL)",
        "delivery_balance": (
            f"coalesce(max_by(quantity, IF({IS_TRANSFER} OR tier = 'po', turn, NULL)), 0)"
        ),
        "log": f"array_join(sort_array({log_entries}).piece, '')",
    }
    return (
        lines.holding(
            union_by_name(
                draw_rows,
                *(_pack_into_struct(df, name) for name, df in struct_inputs.items()),
            )
        )
        .spread()
        .selectExpr("*", "struct(supply_no, step_no) AS turn", f"{_LOG_PIECE} AS piece")
        .groupBy(*LINE_KEY)
        .agg(
            *named_exprs(
                **{name: f"any_value({name}, true)" for name in struct_inputs},
                **summary_exprs,
            )
        )
        .selectExpr(*LINE_KEY, *(f"{name}.*" for name in struct_inputs), *summary_exprs)
    )


def _pack_into_struct(lines: DataFrame, struct_name: str) -> DataFrame:
    non_key_columns = (column for column in lines.columns if column not in LINE_KEY)
    return lines.selectExpr(
        *LINE_KEY, f"struct({', '.join(non_key_columns)}) AS {struct_name}"
    )
