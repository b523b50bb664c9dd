import traceback
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stitchplan import Erp, SourceError
from tests.support.tables import ISSUED, SmallErp, write_table


def test_reports_missing_tables_and_schema_mismatches(spark, tmp_path):
    pq.write_table(pa.table({"warehouse_id": ["1"]}), tmp_path / "warehouses.parquet")
    erp = Erp.from_folder(spark, str(tmp_path))
    with pytest.raises(SourceError, match="Table addresses is missing"):
        erp.require("addresses")
    with pytest.raises(
        SourceError, match="warehouse_id is string .* warehouse_name is missing"
    ):
        erp.require("warehouses")


def test_accepts_narrower_numeric_types_and_extra_columns(spark, tmp_path):
    columns = {
        "note": ["x"],
        "Warehouse_ID": pa.array([7], pa.int32()),
        "warehouse_name": ["A"],
    }
    pq.write_table(pa.table(columns), tmp_path / "warehouses.parquet")
    assert Erp.from_folder(spark, str(tmp_path))["warehouses"].collect() == [(7, "A")]


def test_reads_tables_from_catalog(spark):
    spark.sql("SELECT 'A' AS warehouse_name, 7 AS warehouse_id").createGlobalTempView(
        "warehouses"
    )
    erp = Erp.from_catalog(spark, "global_temp")
    assert erp["warehouses"].dtypes == [
        ("warehouse_id", "bigint"),
        ("warehouse_name", "string"),
    ]
    with pytest.raises(SourceError, match="addresses is missing"):
        erp.require("addresses")


def write_erp_with_code_tables(folder, **overrides: dict) -> str:
    """Write an ERP with one material, one order line and code tables that all contain ID 40."""
    erp = SmallErp()
    material = erp.material(component_category_id=40, sub_category_id=40)
    erp.line(erp.order(mfg_order_type_id=40), material, 1)
    erp.purchase(material, "X", 1)
    erp.tables["purchase_orders"][0]["purchase_type_id"] = 40
    default_codes = {
        "status": [(40, "Released"), (ISSUED, "Issued")],
        "category": [(40, "Trim")],
        "subcategory": [(40, "Fabric")],
        "purchase_type": [(40, "Import"), (ISSUED, "Local")],
        "order_type": [(40, "Sample")],
    }
    for kind, codes in (default_codes | overrides).items():
        rows = [{"code_id": code, "code_name": name} for code, name in codes]
        write_table(folder / f"{kind}_codes.parquet", f"{kind}_codes", rows)
    return erp.write(folder)


def test_rejects_duplicate_lookup_keys(spark, tmp_path):
    duplicate_ids_dir = write_erp_with_code_tables(
        tmp_path / "a", category=[(40, "Trim"), (40, "Fabric")]
    )
    with pytest.raises(SourceError, match="category has the id 40 twice"):
        Erp.from_folder(spark, duplicate_ids_dir).with_code_lists().require(
            "code_names"
        )
    unioned_codes_erp = Erp.from_folder(
        spark, write_erp_with_code_tables(tmp_path / "b")
    ).with_code_lists()
    with pytest.raises(SourceError, match="code_names has the id"):
        unioned_codes_erp.with_rules(codes_by_kind=False).with_checked_codes().require(
            "code_names"
        )


def test_table_stats_are_cached_across_derived_sources(spark, messy):
    erp, calls = Erp.from_folder(spark, messy), []
    for source in (erp, erp.with_rules(min_gap_percent=None)):
        source.measured("warehouses", calls.append)
    assert len(calls) == 1
    erp.with_tables(warehouses=erp["warehouses"].limit(1)).measured(
        "warehouses", calls.append
    )
    assert len(calls) == 2
