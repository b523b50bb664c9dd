"""Shared expressions and helpers for document tables with ``doc_id`` and ``text`` columns.

Ids may be null or duplicated, so documents are identified by a composite key of id and text digest.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

TEXT = "coalesce(text, '')"
DIGEST = f"unhex(sha2({TEXT}, 256))"
DOC_ID = "CAST(doc_id AS BIGINT) AS doc_id"


def filter_documents(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that match ``keys_to_keep`` on ``doc_id`` and ``digest``.

    Rows are deduplicated on id and text but otherwise unchanged. The texts are shuffled once, on a
    key that distributes even a large duplicate group evenly.
    """
    join_key = expr(f"struct({DOC_ID}, {DIGEST} AS digest) AS identity")
    return (
        docs.select(join_key, struct("*").alias("row"))
        .join(
            keys_to_keep.selectExpr("struct(doc_id, digest) AS identity"),
            "identity",
            "semi",
        )
        .dropDuplicates(["identity"])
        .select("row.*")
    )
