"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

# Names and logs repeat across rows, and zstd compresses them much better than the default, Snappy.
COMPRESSION = "zstd"

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="stitchplan-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame once as Parquet in the scratch directory and read it back.

    Writing costs more than a checkpoint, but reads benefit from column pruning and predicate
    pushdown, and Spark selects join strategies from the table's actual size.

    Use this between loop iterations. A checkpoint retains its plan's size estimate, which every
    join multiplies, so after several iterations planning stalls on million-digit arithmetic.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_path(spark, "staged")
    rows.write.parquet(staging_path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(staging_path)
