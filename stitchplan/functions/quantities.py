"""Exact decimal quantities. Floating-point running sums would leave spurious residual demand."""

QUANTITY = "decimal(18,4)"
TOTAL = "decimal(28,4)"
MONEY = "decimal(38,8)"


def quantity(expression: str) -> str:
    """Cast an expression to ``QUANTITY``, rounding half away from zero to four decimal places."""
    return f"CAST({expression} AS {QUANTITY})"


def total(expression: str) -> str:
    """Cast an expression to ``TOTAL``, the wider decimal type used for sums of quantities."""
    return f"CAST({expression} AS {TOTAL})"


def sum_quantity(expression: str, condition: str = "true") -> str:
    """Return SQL that sums a quantity over the rows matching a condition, or 0 if none match."""
    return total(f"coalesce(sum(IF({condition}, {expression}, NULL)), 0)")


def sum_cost(amount: str, price: str) -> str:
    """Return SQL for the unrounded sum of amount times price, ignoring rows with a null price."""
    return f"CAST(coalesce(sum({amount} * {price}), 0) AS {MONEY})"


def to_ticks(expression: str) -> str:
    """Convert a quantity to a fixed-point integer (units of 0.0001) for exact sums in Python."""
    return f"CAST({expression} * 10000 AS bigint)"


def from_ticks(expression: str) -> str:
    """Convert a fixed-point integer (units of 0.0001) back to a decimal quantity."""
    return quantity(f"{expression} * 0.0001")
