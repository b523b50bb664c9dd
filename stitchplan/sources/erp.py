"""Access to ERP tables as schema-validated DataFrames, together with the planning rules."""

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from stitchplan.functions.expressions import union_by_name
from stitchplan.rules import Rules
from stitchplan.session import prepare, run_concurrently
from stitchplan.sources.schemas import (
    ALL_SCHEMAS,
    CODE_TABLES,
    SourceError,
    check_schema,
)
from stitchplan.storage import files

# These lookup tables have low-cardinality join keys, so shuffle joins would be heavily skewed.
# They are broadcast if their files are small; otherwise Spark chooses the join strategy as usual.
_LOOKUP_TABLES = ("warehouses", "addresses", "code_names")
_SMALL_TABLE_BYTES = 4 * 2**20


@dataclass(frozen=True, eq=False)
class Erp:
    """The twelve source tables. ``erp["warehouses"]`` lazily loads and validates a table.

    Attributes:
        read: Function that returns a validated table by name.
        folder: Directory containing the tables, if the source is Parquet.
        replaced: Validated DataFrames that override the source tables.
    """

    spark: SparkSession
    read: Callable[[str], DataFrame]
    rules: Rules = Rules()
    folder: str | None = None
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _measured: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        prepare(self.spark)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, rules: Rules = Rules()
    ) -> Self:
        """Create an ERP source from a folder of ``<table>.parquet`` files or directories."""
        return cls(spark, partial(_read_parquet, spark, folder), rules, folder)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, rules: Rules = Rules()
    ) -> Self:
        """Create an ERP source from a database in the session's catalog."""
        return cls(spark, partial(_read_catalog, spark, database), rules)

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.replaced:
            return self.replaced[table]
        if table not in self._opened:
            self._opened[table] = self.read(table)
        return self._opened[table]

    def require(self, *tables: str) -> Self:
        """Eagerly load and validate tables in parallel, to fail fast before processing starts."""
        tables_to_load = [
            table for table in dict.fromkeys(tables) if table not in self._opened
        ]
        run_concurrently(
            self.spark, *(partial(self.__getitem__, table) for table in tables_to_load)
        )
        return self

    def measured[T](self, table: str, metric_fn: Callable[[DataFrame], T]) -> T:
        """Compute a table metric, memoized across this instance and those derived from it.

        Results for overridden tables are not cached.
        """
        if table in self.replaced:
            return metric_fn(self[table])
        if (table, metric_fn) not in self._measured:
            self._measured[table, metric_fn] = metric_fn(self[table])
        return self._measured[table, metric_fn]

    def codes(self, kind: str) -> DataFrame:
        """Return the ``code_names`` lookup table, filtered by kind if ``codes_by_kind`` is set."""
        codes = self["code_names"]
        return (
            codes.filter(codes.code_kind == kind) if self.rules.codes_by_kind else codes
        )

    def with_checked_codes(self) -> Self:
        """Return a copy that validates that code IDs are unique within their lookup scope."""
        return self._with_codes(lambda: self["code_names"])

    def with_code_lists(self) -> Self:
        """Return a copy that reads its codes from the five ``<kind>_codes`` tables.

        IDs may overlap between tables, but duplicates within a table are rejected.
        """

        def read_code_table(kind: str) -> DataFrame:
            return self[CODE_TABLES[kind]].withColumn("code_kind", lit(kind))

        scoped_erp = self.with_rules(codes_by_kind=True)
        return scoped_erp._with_codes(
            lambda: union_by_name(*map(read_code_table, CODE_TABLES))
        )

    def has_files(self, table: str) -> bool:
        """Return whether a table is read from Parquet files in ``folder``."""
        return self.folder is not None and table not in self.replaced

    def is_small(self, table: str) -> bool:
        """Return whether a table's files are known to be small enough to broadcast."""
        return self.has_files(table) and _is_small_table(
            self.spark, table_path(self.folder, table)
        )

    def with_tables(self, **tables: DataFrame) -> Self:
        """Return a copy with the given tables overridden."""
        validated_tables = {
            table: conform_to_schema(table, df) for table, df in tables.items()
        }
        return replace(self, replaced={**self.replaced, **validated_tables})

    def with_rules(self, **changes) -> Self:
        """Return a copy with the given :class:`Rules` fields updated."""
        return replace(self, rules=replace(self.rules, **changes))

    def _with_codes(self, build_codes: Callable[[], DataFrame]) -> Self:
        """Return a copy that lazily builds and validates ``code_names`` on first access."""

        def read_table(table: str) -> DataFrame:
            return (
                _validate_unique_codes(build_codes(), self.rules)
                if table == "code_names"
                else self[table]
            )

        other_overrides = {
            table: df for table, df in self.replaced.items() if table != "code_names"
        }
        return replace(self, read=read_table, replaced=other_overrides, _opened={})


Source = str | os.PathLike | Erp


def open_erp(spark: SparkSession, source: Source) -> Erp:
    """Resolve a job's ``source`` argument to an :class:`Erp`."""
    return (
        source if isinstance(source, Erp) else Erp.from_folder(spark, os.fspath(source))
    )


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Validate a DataFrame against a table's schema, then select and cast its columns to match."""
    check_schema(table, df.schema)
    return df.selectExpr(
        *(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in ALL_SCHEMAS[table]
        )
    )


def table_path(folder: str, table: str) -> str:
    """Return a table's path within a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def _validate_unique_codes(codes: DataFrame, rules: Rules) -> DataFrame:
    scope_expr = "code_kind" if rules.codes_by_kind else "'code_names'"
    ids = codes.selectExpr(f"{scope_expr} AS list", "code_id").dropna()
    if duplicate := ids.groupBy("list", "code_id").count().filter("count > 1").first():
        raise SourceError(
            f"The list {duplicate.list} has the id {duplicate.code_id} twice"
        )
    return codes


def _read_parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table, validating its schema first because Spark null-fills missing columns."""
    path = table_path(folder, table)
    if not files.exists(spark, path):
        raise SourceError(f"Table {table} is missing: there is no {path}")
    try:
        check_schema(table, spark.read.parquet(path).schema)
    except AnalysisException as error:
        raise SourceError(f"Table {table} has no Parquet files at {path}") from error
    df = spark.read.schema(ALL_SCHEMAS[table]).parquet(path)
    return (
        broadcast(df)
        if table in _LOOKUP_TABLES and _is_small_table(spark, path)
        else df
    )


def _is_small_table(spark: SparkSession, path: str) -> bool:
    return files.size_in_bytes(spark, path) <= _SMALL_TABLE_BYTES


def _read_catalog(spark: SparkSession, database: str, table: str) -> DataFrame:
    try:
        df = spark.table(f"{database}.{table}")
    except AnalysisException as error:
        raise SourceError(
            f"Table {table} is missing from database {database}"
        ) from error
    return conform_to_schema(table, df)
