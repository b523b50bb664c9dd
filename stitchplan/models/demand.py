"""Material demand forecasting and usage-based segmentation."""

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, expr, lit

from stitchplan.extracts.lookups import CATALOG_TABLES, filter_planned_materials
from stitchplan.extracts.orders import repartition_for_order_join
from stitchplan.functions.dates import calendar_days_between
from stitchplan.functions.expressions import literal, named_exprs
from stitchplan.functions.quantities import total
from stitchplan.rules import VOID
from stitchplan.sources.erp import Source, open_erp
from stitchplan.storage.scratch import stored

_ORDER_TABLES = ("raw_allocations", "manufacture_orders")
_RECENT_WEEKS = 4


def weekly_demand_forecast(
    spark: SparkSession,
    source: Source,
    training_weeks: int = 30,
    horizon: int = 8,
    holdout_weeks: int = 8,
) -> DataFrame:
    """Return the weekly ``forecast`` and ``actual`` demand for each subcategory.

    The forecast averages a least-squares trend with the mean demand of recent weeks. The trend
    captures growth, and the recent mean damps the extrapolation. The forecast starts
    ``holdout_weeks`` before the as-of week for backtesting; pass 0 to forecast future demand.
    """
    erp = open_erp(spark, source).require(*_ORDER_TABLES, *CATALOG_TABLES)
    as_of = erp.rules.as_of.date()
    train_start = as_of - timedelta(
        as_of.isoweekday() % 7, weeks=training_weeks + holdout_weeks
    )
    days = calendar_days_between(literal(train_start), "material_date")
    orders = erp["manufacture_orders"].filter(
        f"status_id <> {VOID} AND {days} >= 0 AND {days} < {7 * (training_weeks + horizon)}"
    )
    weekly_demand = (
        filter_planned_materials(erp["raw_allocations"], erp, "sub_category_id")
        .filter("quantity_required > 0")
        .join(orders, "manufacture_id")
        .filter("sub_category_id IS NOT NULL")
        .groupBy("sub_category_id", *named_exprs(week=f"int({days} div 7)"))
        .agg(*named_exprs(demand="sum(quantity_required)"))
    )

    # Missing weeks add nothing to these sums, so they are correctly treated as zero demand.
    mean_week = (training_weeks - 1) / 2
    sum_of_squares = sum((week - mean_week) ** 2 for week in range(training_weeks)) or 1
    lookback = min(_RECENT_WEEKS, training_weeks)
    train_demand = f"IF(week < {training_weeks}, demand, 0)"
    model_params = weekly_demand.groupBy("sub_category_id").agg(
        *named_exprs(
            mean=f"double(sum({train_demand})) / {training_weeks}",
            slope=f"double(sum({train_demand} * (week - {mean_week}))) / {sum_of_squares}",
            level=f"double(sum(IF(week >= {training_weeks - lookback}, {train_demand}, 0))) / {lookback}",
            by_week="map_from_entries(collect_list(struct(week, demand)))",
        )
    )
    forecast_weeks = (
        f"explode(sequence({training_weeks}, {training_weeks + horizon - 1})) AS week"
    )
    return (
        model_params.filter("mean > 0")
        .selectExpr("*", forecast_weeks)
        .selectExpr(
            "sub_category_id",
            f"date_add({literal(train_start)}, 7 * week) AS week_start",
            f"{total('coalesce(by_week[week], 0)')} AS actual",
            f"greatest((mean + slope * (week - {mean_week}) + level) / 2, 0) AS forecast",
        )
    )


def material_segments(
    spark: SparkSession, source: Source, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster materials by order count, customer count and mean required quantity."""
    erp = open_erp(spark, source).require(*_ORDER_TABLES)
    usage = stored(
        repartition_for_order_join(
            erp["raw_allocations"].filter("quantity_required > 0"), erp
        )
        .join(erp["manufacture_orders"], "manufacture_id")
        .groupBy("raw_material_id", "customer_id")
        .agg(
            *named_exprs(
                orders="count(DISTINCT manufacture_id)",
                lines="count(*)",
                required="sum(quantity_required)",
            )
        )
        .groupBy("raw_material_id")
        .agg(
            *named_exprs(
                order_count="sum(orders)",
                customer_count="count(customer_id)",
                mean_required="double(sum(required)) / sum(lines)",
            )
        )
    )
    log_features = expr(
        "array(log1p(order_count), log1p(customer_count), log1p(mean_required))"
    )
    distinct_points = sorted(
        p for (p,) in usage.select(log_features).distinct().take(num_segments + 1)
    )
    if len(distinct_points) <= num_segments:
        segment_id = (
            array_position(
                lit(distinct_points).cast("array<array<double>>"), log_features
            )
            - 1
        )
        return usage.withColumn("segment", segment_id.cast("int"))
    features_df = usage.withColumn("unscaled", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    features_df = scaler.fit(features_df).transform(features_df)
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return (
        kmeans.fit(features_df).transform(features_df).select(*usage.columns, "segment")
    )
