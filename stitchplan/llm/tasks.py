"""Helpers for running Arrow and NumPy code inside Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SLICE_BYTES = 4 * 2**20
_SLICE_ROWS = 10_000
_MAX_BROADCAST_BYTES = 256 * 2**20


class PerWorker[T]:
    """An object built once per Python worker from broadcast data and cached across tasks.

    Raises:
        ValueError: If the serialized data is larger than 256 MiB.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *args):
        data = pickle.dumps(args)
        if len(data) > _MAX_BROADCAST_BYTES:
            raise ValueError(f"A model of {len(data)} bytes is too large to broadcast")
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"data": data})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*pickle.loads(cache["data"]))
        return cache["built"]


def derive(
    df: DataFrame,
    source_col: str,
    compute: Callable[[pa.Array], Sequence],
    columns_ddl: str,
    *,
    keep_source: bool = False,
) -> DataFrame:
    """Add the columns in ``columns_ddl`` by applying ``compute`` to slices of ``source_col``.

    A slice holds about 4 MiB plus its last value. New columns replace any with the same name.
    """
    derived_schema = StructType.fromDDL(columns_ddl)
    passthrough_df = (
        df.drop(*derived_schema.names)
        if keep_source
        else df.drop(source_col, *derived_schema.names)
    )
    has_source = source_col in passthrough_df.columns
    input_df = (
        passthrough_df
        if has_source
        else df.select(*map(_quote_column, passthrough_df.columns), source_col)
    )
    source_idx = input_df.columns.index(source_col)
    arrow_types = to_arrow_schema(derived_schema).types
    num_passthrough = len(passthrough_df.columns)
    schema = StructType(passthrough_df.schema.fields + derived_schema.fields)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch, source_idx):
                values = zip(
                    compute(batch_slice.column(source_idx)), arrow_types, strict=True
                )
                arrays = [
                    _to_arrow_array(column, arrow_type) for column, arrow_type in values
                ]
                yield pa.record_batch(
                    batch_slice.columns[:num_passthrough] + arrays, names=schema.names
                )
                pa.default_memory_pool().release_unused()

    # mapInArrow interprets a dot in an input column name as struct field access.
    safe_names = (f"input_{i}" for i in range(len(input_df.columns)))
    return input_df.toDF(*safe_names).mapInArrow(append_columns, schema)


def map_records(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    columns_ddl: str,
    size: Callable[[dict], int] = lambda record: 0,
) -> DataFrame:
    """Stream each partition's rows, as dicts, through a generator that reads or writes files.

    ``size`` returns an output record's size in bytes. Provide it if records can be large.
    """
    schema = StructType.fromDDL(columns_ddl)
    arrow_schema = to_arrow_schema(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in transform(row for batch in batches for row in batch.to_pylist()):
            buffer.append(record)
            buffer_bytes += size(record)
            if buffer_bytes >= _SLICE_BYTES or len(buffer) >= _SLICE_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(transform_partition, schema)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in an array, plus the final end offset."""
    is_large_type = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(values.buffers()[1], "i8" if is_large_type else "i4")
    return offsets[values.offset : values.offset + len(values) + 1]


def _quote_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _iter_slices(batch: pa.RecordBatch, source_idx: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows == 0:
        return
    values = batch.column(source_idx)
    item_bytes = (
        values.type.value_type.byte_width if pa.types.is_nested(values.type) else 1
    )
    _, starts = np.unique(
        get_offsets(values)[:-1] // (_SLICE_BYTES // item_bytes), True
    )
    for start, stop in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, stop - start)


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
