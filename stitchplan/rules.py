"""ERP codes and site-configurable planning rules."""

from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Self

# Values of status_id. Orders with RELEASED <= status_id < COMPLETE are in progress.
FORECAST = 20
RELEASED = 40
COMPLETE = 90
VOID = 95

# The mfg_order_type_id of internal orders, which are excluded from planning.
INTERNAL_ORDER = 820

# The status name of open purchase orders.
ISSUED = "Issued"

# Placeholder name for orders without a customer.
NO_CUSTOMER = "Dummies"

# A receipt may fall short by this many purchase units and still count as complete.
RECEIPT_TOLERANCE = 1


@dataclass(frozen=True)
class Rules:
    """Planning configuration, including the scope and the as-of timestamp.

    Attributes:
        as_of: Timestamp of the source snapshot. Jobs always use it as the current time.
        categories: Names of the material categories to plan.
        skipped_statuses: Statuses of manufacture orders excluded from material demand.
        min_gap_percent: Minimum unscheduled percentage of a purchase line for it to get a projected
            delivery. ``None`` disables projection.
        merge_equal_rows: Whether to deduplicate order lines and stock bins that are identical in
            every reported column.
        codes_by_kind: Whether to restrict code lookups to the matching ``code_kind``. Required
            when IDs overlap between code lists.
    """

    as_of: datetime = datetime(2024, 10, 1, 12)
    categories: tuple[str, ...] = ("Fabric", "Trim")
    skipped_statuses: tuple[int, ...] = (FORECAST, COMPLETE, VOID)
    min_gap_percent: float | None = 5
    merge_equal_rows: bool = True
    codes_by_kind: bool = False

    def __post_init__(self):
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must be in the ERP's local time, without a time zone"
            )

    def to_json(self) -> dict:
        """Serialize the rules to a JSON-compatible dict to store with a run or snapshot."""
        return asdict(self) | {"as_of": self.as_of.isoformat()}

    @classmethod
    def from_json(cls, data: dict) -> Self:
        """Deserialize rules from the output of :meth:`to_json`."""
        values = {k: tuple(v) if isinstance(v, list) else v for k, v in data.items()}
        return cls(**values | {"as_of": datetime.fromisoformat(data["as_of"])})
