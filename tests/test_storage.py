from types import SimpleNamespace

import pytest
from stitchplan.storage.scratch import get_scratch_root
from stitchplan.storage.versions import VersionStore


def test_read_ignores_uncommitted_version(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    store.write(spark.range(1))
    with pytest.raises(OSError, match="stopped"), store.new() as uncommitted_version:
        spark.range(2).write.parquet(uncommitted_version.path)
        raise OSError("stopped")
    assert store.read().count() == 1
    store.write(spark.range(3))
    assert store.read().count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
