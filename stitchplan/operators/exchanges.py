"""Improve all-or-nothing admission by exchanging admitted claimants for higher-value rejected ones.

Each resource's unused capacity, followed by its admitted claims in ascending order of unit value,
is mapped to consecutive intervals on a cumulative quantity axis. The claims of rejected candidates
are mapped to the same axis, and a candidate must displace every admitted claimant (``holder``) it
overlaps. Candidate intervals are disjoint, so any number of exchanges can be applied in parallel,
even on a heavily contested resource, and each one increases the total admitted value.
"""

from pyspark.sql import DataFrame

from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.functions.quantities import total, sum_quantity
from stitchplan.operators.admission import find_rejected_claimants
from stitchplan.operators.groups import Groups
from stitchplan.operators.joins import join_as_of, join_overlapping_intervals
from stitchplan.storage.scratch import staged, stored


def find_rejected_after_exchanges(claims: DataFrame, max_passes: int) -> DataFrame:
    """Run :func:`find_rejected_claimants`, then apply exchanges that increase the admitted value.

    Rejected claimants are reconsidered after each pass, so none of those returned fits in the
    remaining capacity.

    Args:
        claims: Same as for :func:`find_rejected_claimants`, plus the claimant's positive ``value``.
    """
    resource_scarcity = claims.groupBy("resource").agg(
        *named_exprs(scarce="sum(amount) > min(capacity)")
    )
    contested = stored(
        claims.join(stored(resource_scarcity.filter("scarce")), "resource", "semi")
    )
    by_resource = Groups.of(contested, "resource")
    rejected = find_rejected_claimants(contested)
    for _ in range(max_passes):
        flagged_claims = staged(_flag_claimants(contested, rejected, "refused"))
        exchanged = stored(
            _find_improving_exchanges(by_resource.holding(flagged_claims))
        )
        if exchanged.isEmpty():
            break
        reordered_claims = _flag_claimants(
            flagged_claims, exchanged, "changed"
        ).selectExpr(
            "claimant",
            "resource",
            "amount",
            "capacity",
            "struct(refused <> changed, turn) AS turn",
        )
        rejected = find_rejected_claimants(stored(reordered_claims))
    return rejected


def _find_improving_exchanges(claims: Groups) -> DataFrame:
    """Return candidates worth more than their displaced holders combined, plus those holders."""
    holdings = claims.holding(
        _with_cumulative_intervals(_build_holdings(claims), "yield", "holder")
    )
    candidates = _with_cumulative_intervals(
        _find_candidate_claims(claims, holdings), "-sure_gain", "turn"
    )
    overlaps = join_overlapping_intervals(
        claims.holding(candidates),
        holdings,
        ["claimant", "value"],
        ["holder", "holder_value"],
    )
    conflicts = stored(
        overlaps.select("claimant", "value", "holder", "holder_value").distinct()
    )
    accepted_candidates = (
        conflicts.groupBy("claimant", "value")
        .agg(*named_exprs(displaced="sum(holder_value)"))
        .filter("displaced < value")
        .join(candidates.filter("stop > capacity"), "claimant", "anti")
    )
    return (
        conflicts.join(accepted_candidates, "claimant", "semi")
        .selectExpr("explode(array_compact(array(claimant, holder))) AS claimant")
        .distinct()
    )


def _build_holdings(claims: Groups) -> Groups:
    """Return admitted claims, plus each resource's unused capacity with a null ``holder``."""
    admitted = claims.rows.filter("NOT refused").selectExpr(
        "resource",
        "amount",
        "claimant AS holder",
        "value AS holder_value",
        "double(value) / double(amount) AS yield",
    )
    unused_expr = total(f"min(capacity) - {sum_quantity('amount', 'NOT refused')}")
    unused_capacity = claims.rows.groupBy("resource").agg(
        *named_exprs(amount=unused_expr, holder_value="0")
    )
    return claims.holding(union_by_name(admitted, unused_capacity.filter("amount > 0")))


def _find_candidate_claims(claims: Groups, holdings: Groups) -> Groups:
    """Return claims of rejected claimants worth more than each resource's displacement cost."""
    cumulative_costs = holdings.holding(
        holdings.scan("stop").running(cost="sum(holder_value)").rows
    ).stored()
    rejected = claims.holding(claims.rows.filter("refused"))
    candidates = (
        join_as_of(
            rejected,
            cumulative_costs,
            left_at="amount",
            right_at=total("stop - size"),
            tie_break="stop",
            columns=["cost"],
            inclusive=False,
        )
        .groupBy("claimant", "value")
        .agg(*named_exprs(least_cost="max(cost)", sure_gain="value - sum(cost)"))
        .filter("least_cost < value")
        .select("claimant", "sure_gain")
    )
    return claims.holding(rejected.rows.join(candidates, "claimant"))


def _with_cumulative_intervals(claims: Groups, *order_by: str) -> DataFrame:
    running_totals = claims.scan(*order_by).running(through="sum(amount)").rows
    return stored(
        running_totals.selectExpr("*", "amount AS size", f"{total('through')} AS stop")
    )


def _flag_claimants(
    claims: DataFrame, claimants: DataFrame, flag_col: str
) -> DataFrame:
    flags = claimants.selectExpr("claimant", f"true AS {flag_col}")
    return claims.join(flags, "claimant", "left").fillna(False, flag_col)
