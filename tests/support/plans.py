"""Capture a job's physical plans so tests can check its shuffles and broadcasts."""

from collections.abc import Callable
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def capture_query_plans(job: Callable[[], DataFrame]) -> str:
    """Run a job and return the physical plans of its checkpoints, Parquet writes and result."""
    with _spy_on(DataFrame, "checkpoint") as checkpoint_spy, _spy_on(
        DataFrameWriter, "parquet"
    ) as write_spy:
        result_df = job()
    checkpointed_dfs = [call.args[0] for call in checkpoint_spy.call_args_list]
    written_dfs = [call.args[0]._df for call in write_spy.call_args_list]
    return "\n".join(map(plan_of, [*checkpointed_dfs, *written_dfs, result_df]))


def _spy_on(target_class: type, method_name: str):
    return patch.object(
        target_class,
        method_name,
        autospec=True,
        side_effect=getattr(target_class, method_name),
    )
