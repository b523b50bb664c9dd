import random
from collections import Counter
from dataclasses import replace

import pytest
from stitchplan.operators.components import connected_components
from stitchplan.operators.groups import Groups
from stitchplan.storage.scratch import stored
from tests.support import by_hand
from tests.support.settings import changed_settings


@pytest.fixture(scope="module")
def events(spark):
    """Return events with two hot keys (one of them null) and many low-frequency keys."""
    rng = random.Random(0)
    rows = [
        (
            event_id,
            rng.choice([1, None, rng.randint(2, 60)]),
            rng.choice([None, 0, 0, rng.randint(1, 30)]),
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for event_id in range(900)
    ]
    return stored(spark.createDataFrame(rows, "id int, key int, at int, value int"))


def test_group_of_duplicate_rows_is_split_across_partitions(spark, small_tasks):
    duplicates_df = spark.range(4000).selectExpr("id div 4000 AS key")
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = (
            Groups.of(duplicates_df, "key").scan().running(number="count(*)").rows
        )
        rows = numbered_df.selectExpr(
            "number", "spark_partition_id() AS task"
        ).collect()
    assert sorted(row.number for row in rows) == list(range(1, 4001))
    assert max(Counter(row.task for row in rows).values()) < 1600


def test_small_groups_are_not_flagged_as_skewed(events):
    assert not Groups.of(events, "key").skewed


def test_connected_components_on_long_path_star_and_pairs(spark, small_tasks):
    edges = [(node, node + 1) for node in range(200)]
    edges += [(-1, -node) for node in range(2, 150)]
    edges += [(node, node + 1) for node in range(1000, 1100, 2)] * 2
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert len(labels) == len({node for edge in edges for node in edge})
    assert by_hand.reference_components(labels) == by_hand.reference_components(edges)


def test_plan_size_estimate_stays_bounded_across_iterations(spark, small_tasks):
    labels_df = connected_components(
        spark.range(5000).selectExpr("id AS a", "id + 1 AS b")
    )
    estimated_bytes = (
        labels_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert labels_df.select("component").distinct().count() == 1
    assert len(str(estimated_bytes)) < 200
