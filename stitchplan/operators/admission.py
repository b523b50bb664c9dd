"""All-or-nothing admission: in priority order, each claimant is granted all of its claims or none.

The result matches sequential greedy admission, but most decisions can be made in parallel. Each
pending claim tracks its remaining capacity (``room``): the capacity minus the amount granted to
higher-priority claimants. Each pass applies these rules to all resources at once:

* a claimant is rejected if any of its claims exceeds the remaining capacity;
* claims on a resource that can satisfy all of them cannot affect the result and are dropped;
* a claimant is admitted if each claim fits even after all pending claims ahead of it.

Long dependency chains between claimants would require many passes, so each pass also processes a
bounded number of the highest-priority pending claims sequentially in a single task.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.functions.quantities import to_ticks
from stitchplan.operators.groups import Groups
from stitchplan.session import register_pickle_by_value, get_max_task_rows
from stitchplan.storage.scratch import staged, stored

register_pickle_by_value(__name__)

_CLAIM_COLUMNS = ("claimant", "turn", "resource", "amount")
_PREFIX_SAMPLE_SIZE = 100


def find_rejected_claimants(claims: DataFrame) -> DataFrame:
    """Return the rejected ``claimant`` IDs. All other claimants are admitted.

    Args:
        claims: Materialized DataFrame with one row per ``claimant`` and ``resource`` (both
            bigint), a positive ``amount``, the resource's ``capacity`` and a sortable priority
            ``turn`` that is unique to the claimant (lowest first).
    """
    max_task_rows = get_max_task_rows(claims.sparkSession)
    pending_claims = claims.selectExpr(*_CLAIM_COLUMNS, "capacity AS room")
    rejected_dfs = []
    while True:
        rejected_dfs.append(
            stored(pending_claims.filter("amount > room").select("claimant").distinct())
        )
        contested = _get_contested_claims(
            stored(pending_claims.join(rejected_dfs[-1], "claimant", "anti"))
        )
        is_last_pass = contested.total <= max_task_rows
        decisions = stored(
            _admit_sequentially(contested.rows)
            if is_last_pass
            else _find_guaranteed_admissions(contested)
            .union(_admit_sequentially(_get_earliest_claims(contested, max_task_rows)))
            .distinct()
        )
        rejected_dfs.append(decisions.filter("NOT admitted").select("claimant"))
        if is_last_pass:
            return union_by_name(*rejected_dfs)
        pending_claims = staged(_get_undecided_claims(contested, decisions))


def _get_contested_claims(claims: DataFrame) -> Groups:
    resource_scarcity = claims.groupBy("resource").agg(
        *named_exprs(scarce="sum(amount) > min(room)")
    )
    contested = claims.join(
        stored(resource_scarcity.filter("scarce")), "resource", "semi"
    )
    return Groups.of(stored(contested), "resource")


def _find_guaranteed_admissions(contested: Groups) -> DataFrame:
    return (
        contested.scan("turn", rereadable=True)
        .running(wanted="sum(amount)")
        .rows.groupBy("claimant")
        .agg(*named_exprs(admitted="bool_and(wanted <= room)"))
        .filter("admitted")
    )


def _get_earliest_claims(contested: Groups, limit: int) -> DataFrame:
    """Return roughly the first ``limit`` claims by ``turn``, using a sampled cutoff."""
    rank = min(_PREFIX_SAMPLE_SIZE, limit)
    sample = contested.rows.select("turn").sample(rank / limit, seed=0)
    cutoff = sample.orderBy("turn").limit(rank).selectExpr("max(turn)").scalar()
    return contested.rows.filter(contested.rows.turn < cutoff)


def _get_undecided_claims(contested: Groups, decisions: DataFrame) -> DataFrame:
    """Return undecided claims, with ``room`` reduced by newly admitted claims ahead of them."""
    not_rejected = contested.rows.join(decisions, "claimant", "left").filter(
        "admitted IS NOT FALSE"
    )
    return (
        contested.holding(not_rejected)
        .scan("turn")
        .running(granted="sum(IF(admitted, amount, 0))")
        .rows.filter("admitted IS NULL")
        .selectExpr(*_CLAIM_COLUMNS, "room - granted AS room")
    )


def _admit_sequentially(claims: DataFrame) -> DataFrame:
    return (
        claims.repartition(1)
        .sortWithinPartitions("turn")
        .selectExpr("claimant", "resource", to_ticks("amount"), to_ticks("room"))
        .mapInArrow(_admit_partition, "claimant bigint, admitted boolean")
    )


def _admit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(
            *(column.to_numpy().tolist() for column in batch.columns), strict=True
        )
    )
    granted, decisions = Counter(), {}
    for claimant, claimant_rows in groupby(rows, key=itemgetter(0)):
        claims = [row[1:] for row in claimant_rows]
        has_capacity = all(
            granted[resource] + amount <= capacity
            for resource, amount, capacity in claims
        )
        if has_capacity:
            granted.update({resource: amount for resource, amount, _ in claims})
        decisions[claimant] = has_capacity
    if decisions:
        yield pa.record_batch(
            {"claimant": list(decisions), "admitted": list(decisions.values())}
        )
