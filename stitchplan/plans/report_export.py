"""Export a completed run's reports as spreadsheet-compatible CSV cross-tabs.

Each report has a folder with one file per row range, partitioned by the first row number::

    shortage_by_part_number/from_row=0000000001/part-<...>.csv

Every file starts with the header. A report split into column blocks has one folder per block.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, posexplode, when

from stitchplan.functions.expressions import union_by_name
from stitchplan.operators.groups import Groups
from stitchplan.plans.csv_export import DIALECT, ROWS_PER_FILE
from stitchplan.plans.report_pack import report_of, sheet_labels, sheet_records
from stitchplan.plans.run import Run
from stitchplan.reports.crosstabs import CrossTab, standard_reports
from stitchplan.session import run_concurrently
from stitchplan.sources.erp import Source, open_erp
from stitchplan.storage import files
from stitchplan.storage.scratch import new_scratch_path

_CELLS_PER_FILE = 20_000_000


def planner_report_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run planning, export the reports to a sibling folder, and return their non-zero cells."""
    run = Run(spark, output or new_scratch_path(spark, "runs"))
    run.complete(open_erp(spark, source))
    export_reports(run, f"{run.folder}-export")
    return read_exported_cells(spark, f"{run.folder}-export")


def export_reports(
    run: Run, folder: str, cells_per_file: int = _CELLS_PER_FILE
) -> None:
    """Write the run's stored reports to a new folder, rounded to two decimal places.

    The run is not modified. The ``export.json`` manifest is written last and records each sheet's
    column count.

    Raises:
        SourceError: If the run is missing or incomplete.
    """
    sheets = run.sheets()
    reports = standard_reports(run.rules().as_of)

    def export_sheet(name: str) -> int:
        return _write_sheet(
            sheets[name], reports[report_of(name)], f"{folder}/{name}", cells_per_file
        )

    column_counts = run_concurrently(
        run.spark, *(partial(export_sheet, name) for name in sheets)
    )
    files.create_json(
        run.spark,
        f"{folder}/export.json",
        dict(zip(sheets, column_counts, strict=True)),
    )


def read_exported_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported ``cell`` other than 0.00, with its labels and 1-based ``row_no``."""
    sheets = files.read_json(spark, f"{folder}/export.json").items()
    return union_by_name(
        *(
            _read_sheet(spark, folder, name, column_count)
            for name, column_count in sheets
        )
    )


def _write_sheet(
    sheet: DataFrame, report: CrossTab, folder: str, cells_per_file: int
) -> int:
    """Write a sheet as CSV files and return its column count.

    The header is written as a data row because Spark rejects column names that differ only by case.
    """
    header = [" ".join(report.rows), *sheet_labels(sheet)]
    rows_per_file = max(min(ROWS_PER_FILE, cells_per_file // len(header)), 1)
    records = sheet_records(sheet).selectExpr("*", "0 AS sheet")
    ordered_scan = Groups.of(records, "sheet").scan(
        report.position("row_label"), rereadable=True
    )
    fields = expr(
        "array_prepend(transform(values, value -> string(round(value, 2))), row_label)"
    )
    with_header = when(expr("row_no = first_row"), array(lit(header), fields))
    (
        ordered_scan.running(row_no="count(*)")
        .derive(first_row=f"row_no - (row_no - 1) % {rows_per_file}")
        .rows.select(
            "first_row", "row_no", posexplode(with_header.otherwise(array(fields)))
        )
        .selectExpr("*", "format_string('%010d', first_row) AS from_row")
        .repartition("from_row")
        .sortWithinPartitions("from_row", "row_no", "pos")
        .selectExpr(
            "from_row",
            *(f"col[{index}] AS field_{index}" for index in range(len(header))),
        )
        .write.partitionBy("from_row")
        .options(**DIALECT | {"header": "false"}, quoteAll=True)
        .csv(folder)
    )
    return len(header)


def _read_sheet(
    spark: SparkSession, folder: str, sheet_name: str, column_count: int
) -> DataFrame:
    fields = [f"field_{index}" for index in range(column_count)]
    reader = spark.read.schema(
        ", ".join([*(f"{name} string" for name in fields), "from_row long"])
    )
    options = DIALECT | {"header": "false", "multiLine": "true", "mode": "FAILFAST"}
    file_window = "OVER (PARTITION BY from_row ORDER BY position)"
    return (
        reader.options(**options)
        .csv(f"{folder}/{sheet_name}")
        .selectExpr(
            "from_row",
            "monotonically_increasing_id() AS position",
            f"transform(array({', '.join(fields)}), field -> coalesce(field, '')) AS cell",
        )
        .selectExpr(
            "*",
            f"first(cell) {file_window} AS label",
            f"row_number() {file_window} - 2 AS offset",
        )
        .filter("offset >= 0")
        .selectExpr(
            f"'{report_of(sheet_name)}' AS report",
            "cell[0] AS row_label",
            "from_row + offset AS row_no",
            f"inline(slice(arrays_zip(label, cell), 2, {column_count}))",
        )
        .filter("cell <> '0.00'")
        .selectExpr("report", "row_label", "label AS column_label", "row_no", "cell")
    )
