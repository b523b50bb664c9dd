"""Spark session settings that let a few hundred rows exercise the large-data code paths."""

from contextlib import contextmanager

from stitchplan.session import SMALL_GROUP_ROWS, TASK_ROWS

SMALL_TASK_SETTINGS = {SMALL_GROUP_ROWS: "5", TASK_ROWS: "40"}
CLUSTER_LIKE_SETTINGS = SMALL_TASK_SETTINGS | {
    "spark.sql.autoBroadcastJoinThreshold": "-1"
}


@contextmanager
def changed_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
