import re

import pytest

from stitchplan.catalog.duplicates import similar_components
from stitchplan.catalog.pairing import missing_order_lines
from tests.support.plans import capture_query_plans
from tests.support.tables import SmallErp


def test_similar_components_broadcasts_only_token_counts(spark, tmp_path):
    erp = SmallErp()
    for name in (
        "brushed fleece 320",
        "brushed fleece 3200",
        "plain jersey",
        "plain jersey",
    ):
        erp.material(name)
    plans = capture_query_plans(lambda: similar_components(spark, erp.write(tmp_path)))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plans)) <= {"token"}


@pytest.mark.parametrize(
    ("order_type", "expected"), [(800, [(20, 2, 1, 1, 0.95, 1.0)]), (820, [])]
)
def test_flags_planned_order_missing_frequently_paired_material(
    spark, tmp_path, order_type, expected
):
    erp = SmallErp()
    for i in range(20):
        order = erp.order(mfg_order_type_id=800 if i < 19 else order_type)
        for material in (1, 2) if i < 19 else (1,):
            erp.line(order, material, 1)
    assert missing_order_lines(spark, erp.write(tmp_path)).collect() == expected
