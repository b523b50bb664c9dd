"""Tests that large order line inputs are explicitly repartitioned to avoid oversized tasks."""

import re

import pytest
from stitchplan.extracts.stock import stock_commitments
from stitchplan.models.demand import material_segments
from stitchplan.session import SMALL_GROUP_ROWS
from stitchplan.sources.erp import open_erp
from tests.support.plans import capture_query_plans
from tests.support.settings import CLUSTER_LIKE_SETTINGS, changed_settings
from tests.support.tables import SmallErp

NUM_ORDERS = 400
REPARTITION_BY_ORDER_PATTERN = re.compile(
    r"hashpartitioning\(manufacture_id#\w+, \d+\), REPARTITION_BY_NUM"
)


@pytest.fixture
def crowded(spark, tmp_path):
    """Yield a skewed ERP whose orders each use one shared and one unique material."""
    erp = SmallErp()
    shared_material = erp.material("care label")
    for _ in range(NUM_ORDERS):
        order = erp.order()
        erp.line(order, shared_material, 1)
        erp.line(order, erp.material(), 1)
    with changed_settings(spark, CLUSTER_LIKE_SETTINGS | {SMALL_GROUP_ROWS: "100"}):
        yield open_erp(spark, erp.write(tmp_path))


def test_material_segments_repartitions_by_order(spark, crowded):
    assert REPARTITION_BY_ORDER_PATTERN.search(
        capture_query_plans(lambda: material_segments(spark, crowded))
    )


def test_stock_commitments_repartitions_by_order(spark, crowded):
    assert REPARTITION_BY_ORDER_PATTERN.search(
        capture_query_plans(lambda: stock_commitments(spark, crowded))
    )
