"""Tests that large allocations minimize shuffles and keep task sizes small."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from stitchplan.allocation import coverage
from stitchplan.allocation.coverage import allocate, allocate_stock
from stitchplan.audits.sampling import coverage_audit_sample
from stitchplan.extracts.purchases import purchase_order_extract
from stitchplan.session import SMALL_GROUP_ROWS
from stitchplan.sources.erp import open_erp
from stitchplan.storage.scratch import staged
from stitchplan.storage.versions import VersionStore
from tests.support.plans import plan_of, capture_query_plans
from tests.support.settings import CLUSTER_LIKE_SETTINGS, changed_settings
from tests.support.tables import A, B, SmallErp, parse_month_day

NUM_ORDERS = 200
SLICED_JOIN_PATTERN = r"Join \[raw_material_id#\w+, _slice#\w+\]"


@pytest.fixture
def erp(spark, tmp_path):
    """Yield a skewed ERP whose undersupplied orders each use one shared and one unique material."""
    builder = SmallErp()
    shared_material = builder.material("care label")
    builder.bin(shared_material, A, 150)
    builder.purchase(shared_material, "PO", 20, schedule=[("10-03", 20)])
    builder.line(builder.order(status_id=20), shared_material, 1)
    for _ in range(NUM_ORDERS):
        order = builder.order()
        unique_material = builder.material()
        builder.line(order, shared_material, 1)
        builder.line(order, unique_material, 4)
        builder.bin(unique_material, A, 1)
        builder.bin(unique_material, B, 2)
    with changed_settings(spark, CLUSTER_LIKE_SETTINGS | {SMALL_GROUP_ROWS: "100"}):
        yield open_erp(spark, builder.write(tmp_path / "erp"))


def test_supply_is_not_reused_when_purchases_or_rules_differ(erp):
    erp_without_po = erp.with_tables(
        purchase_orders=erp["purchase_orders"].filter("po_number <> 'PO'")
    )
    supplies = coverage.materialize_supply_per_run(
        [erp, erp_without_po, erp.with_rules(categories=("Trim",))]
    )
    assert [supply.rows.count() for supply in supplies] == [1, 0, 0]


def test_only_skewed_materials_are_sliced(erp):
    plans = capture_query_plans(allocate_stock(erp).stock_draws)
    warehouse_window_pattern = (
        r"windowspecdefinition\(raw_material_id#\w+, warehouse_id#\w+, (\w+)#"
    )
    assert set(re.findall(warehouse_window_pattern, plans)) == {"_slice", "is_line"}


def get_compression_codecs(df) -> set[str]:
    footers = (
        pq.read_metadata(path.removeprefix("file://")) for path in df.inputFiles()
    )
    return {footer.row_group(0).column(0).compression for footer in footers}


def test_version_store_uses_zstd_compression(spark, tmp_path):
    assert get_compression_codecs(
        VersionStore(spark, str(tmp_path)).write(spark.range(1000))
    ) == {"ZSTD"}


def test_purchase_extract_has_no_shuffle_after_row_numbering(spark, erp):
    downstream_plan, window_match, _ = plan_of(
        purchase_order_extract(spark, erp)
    ).partition("Window")
    assert window_match and "Exchange" not in downstream_plan


def test_staged_data_uses_zstd_compression(spark):
    assert get_compression_codecs(staged(spark.range(1000))) == {"ZSTD"}


def test_audit_sample_uses_sliced_join_for_category_lookup(spark, erp):
    with patch("stitchplan.audits.sampling.allocate", return_value=allocate(erp)):
        assert re.search(
            SLICED_JOIN_PATTERN,
            capture_query_plans(lambda: coverage_audit_sample(spark, erp)),
        )
