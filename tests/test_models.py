from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from stitchplan import Erp
from stitchplan.models.demand import material_segments, weekly_demand_forecast
from stitchplan.models.lead_times import lead_time_model
from stitchplan.models.risks import late_delivery_model, overconsumption_model
from tests.support.tables import SmallErp, parse_month_day


@pytest.fixture(scope="module")
def history(data_dir):
    return data_dir / "sf0.1"


def compute_roc_auc(scored_pdf: pd.DataFrame, label_col: str) -> float:
    labeled_pdf = scored_pdf.dropna(subset=label_col)
    is_positive = labeled_pdf[label_col].astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (labeled_pdf.risk.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_lead_time_model_has_no_target_leakage(spark, data_dir):
    erp = Erp.from_folder(spark, str(data_dir / "sf0.01"))
    masked_date = expr("IF(order_date < DATE '2024-08-01', schedule_date, NULL)")
    masked_orders_df = erp["purchase_orders"].withColumn("schedule_date", masked_date)
    masked_erp = erp.with_tables(purchase_orders=masked_orders_df)
    baseline_predictions, masked_predictions = (
        {
            row.purchase_id: row.predicted_days
            for row in lead_time_model(spark, source).collect()
        }
        for source in (erp, masked_erp)
    )
    assert masked_predictions == pytest.approx(baseline_predictions)


def test_late_delivery_model_exceeds_auc_threshold(spark, history):
    scored_pdf = late_delivery_model(spark, history).toPandas()
    assert not scored_pdf.duplicated(["purchase_detail_id", "po_delivery_id"]).any()
    assert scored_pdf.risk.between(0, 1).all()
    assert compute_roc_auc(scored_pdf, "is_late") > 0.62


def test_overconsumption_model_exceeds_auc_threshold(spark, data_dir):
    scored_pdf = overconsumption_model(spark, data_dir / "sf0.01").toPandas()
    assert not scored_pdf.duplicated(["manufacture_id", "raw_material_id"]).any()
    assert scored_pdf.risk.between(0, 1).all()
    assert compute_roc_auc(scored_pdf, "overconsumed") > 0.76


def test_lead_time_model_combines_vendor_and_type_and_ignores_placeholder_dates(
    spark, tmp_path
):
    erp = SmallErp()

    def add_po(vendor, po_type, order_date, lead_days):
        schedule_date = (
            None
            if lead_days is None
            else parse_month_day(order_date) + timedelta(lead_days)
        )
        fields = {
            "vendor_id": vendor,
            "purchase_type_id": po_type,
            "schedule_date": schedule_date,
        }
        return erp.add(
            "purchase_orders", order_date=parse_month_day(order_date), **fields
        )

    for vendor, po_type, lead_days in [(1, 1, 19), (1, 2, 39), (2, 1, 59)] * 10:
        add_po(vendor, po_type, "05-01 23:00", lead_days)
    placeholder_po = add_po(1, 1, "05-01", 9000)
    negative_lead_time_po = add_po(1, 2, "05-01", -3)
    unseen_pair_po = add_po(2, 2, "08-01", 100)
    null_vendor_po = add_po(None, 404, "09-01", None)
    predictions = {
        r.purchase_id: r[1:]
        for r in lead_time_model(spark, erp.write(tmp_path)).collect()
    }
    assert 19 < predictions.pop(null_vendor_po)[1] < 119
    assert predictions == {
        placeholder_po: (None, pytest.approx(19, rel=0.05)),
        negative_lead_time_po: (None, pytest.approx(39, rel=0.05)),
        unseen_pair_po: (100, pytest.approx(119, rel=0.05)),
    }


def test_vendor_with_late_delivery_history_has_higher_risk(spark, tmp_path):
    erp = SmallErp()
    material = erp.material()

    def add_po_line(vendor, received, *schedule):
        detail_id = erp.purchase(material, "X", 10, received, schedule)
        erp.tables["purchase_orders"][-1]["vendor_id"] = vendor
        return detail_id

    for vendor, received in [(1, 0), (2, 10)] * 10:
        add_po_line(vendor, received, ("09-14 23:59", 10))
    late_vendor_line = add_po_line(1, 10, ("09-15", 10))
    null_vendor_line = add_po_line(None, 0, ("10-20", 10), (None, 5))
    on_time_vendor_line = add_po_line(2, 0, ("10-01 11:00", 10), ("10-20", 0))
    erp.tables["po_delivery_details"].append(erp.tables["po_delivery_details"][-2])
    rows = late_delivery_model(spark, erp.write(tmp_path)).orderBy("risk").collect()
    actual = [(row.purchase_detail_id, row.is_late) for row in rows]
    assert actual == [
        (on_time_vendor_line, True),
        (null_vendor_line, None),
        (late_vendor_line, False),
    ]


def test_subcategory_with_overconsumption_history_has_higher_risk(spark, tmp_path):
    erp = SmallErp()
    overconsumed, within_plan, uncategorized = (
        erp.material(sub_category_id=sub) for sub in (1, 2, None)
    )
    for _ in range(10):
        completed_order = erp.order(due="07-31", status_id=90)
        erp.line(completed_order, overconsumed, 10, quantity_withdrawn=11)
        erp.line(
            completed_order, within_plan, 10, quantity_withdrawn=11, quantity_adjust=1
        )
    erp.line(erp.order(due=None, status_id=90), overconsumed, 10)
    erp.line(
        erp.order(due="08-01", status_id=90), within_plan, 10, quantity_withdrawn=99
    )
    erp.line(erp.order(due="07-01"), uncategorized, 10)
    erp.line(erp.order(status_id=95), overconsumed, 10)
    rows = overconsumption_model(spark, erp.write(tmp_path)).orderBy("risk").collect()
    actual = [(row.raw_material_id, row.overconsumed) for row in rows]
    assert actual == [(within_plan, True), (uncategorized, None), (overconsumed, False)]


def test_demand_forecast_uses_only_training_window(spark, tmp_path):
    erp = SmallErp()
    steady, discontinued, new, uncategorized = (
        erp.material(sub_category_id=sub) for sub in (1, 2, 3, None)
    )
    orders = [
        erp.order(material_date=parse_month_day("01-13 23:00") + timedelta(weeks=n))
        for n in range(-1, 31)
    ]
    for order in orders[1:-1]:
        erp.line(order, steady, 5)
        erp.line(order, steady, 5)
    for order, material in [
        (orders[1], discontinued),
        (orders[1], uncategorized),
        (orders[-1], new),
    ]:
        erp.line(order, material, 100)
    for order in (
        orders[0],
        orders[-1],
        erp.order(due=None),
        erp.order(due="05-01", status_id=95),
    ):
        erp.line(order, steady, 999)
    rows = weekly_demand_forecast(spark, erp.write(tmp_path)).collect()
    assert sorted(rows) == [
        (
            sub,
            (parse_month_day("08-04") + timedelta(weeks=n)).date(),
            999 * ((sub, n) == (1, 0)),
            forecast,
        )
        for sub, forecast in [(1, pytest.approx(10)), (2, 0)]
        for n in range(8)
    ]


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    erp = SmallErp()
    material = erp.material()
    erp.line(erp.order(), material, 5)
    erp.purchase(material, "X", 10, schedule=[("10-20", 10)])
    source_dir = erp.write(tmp_path)
    assert lead_time_model(spark, source_dir).first().predicted_days == pytest.approx(
        45
    )
    assert late_delivery_model(spark, source_dir).first()[2:] == (None, 0.5)
    assert overconsumption_model(spark, source_dir).first()[2:] == (None, 0.5)
    assert material_segments(spark, source_dir).first().segment == 0
