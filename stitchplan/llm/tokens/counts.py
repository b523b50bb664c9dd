"""Cached token counts, so that no text is encoded twice with the same tokenizer.

The cache is a Parquet table of content digests and counts, partitioned by the tokenizer's version
digest. It is append-only and a count never changes, so concurrent runs or retries after a crash
can at worst write duplicate rows.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stitchplan.functions.expressions import named_exprs
from stitchplan.llm.documents import DIGEST, DOC_ID, TEXT
from stitchplan.llm.salting import SaltingPlan
from stitchplan.llm.tasks import derive, get_offsets, to_strings
from stitchplan.llm.tokens.encoders import TokenizerFile
from stitchplan.session import prepare
from stitchplan.storage import files
from stitchplan.storage.scratch import staged

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    cache_dir: str,
    normalized: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``cached`` flag for each row.

    Only cache misses are encoded, once per distinct text, and their counts are appended to the
    cache. Texts are deduplicated before the shuffle, so heavy duplication doesn't cause skew. If
    the misses are few enough for Spark to broadcast, no other text is shuffled.

    A null text is treated as empty and has no tokens. Texts are not truncated, and special token
    strings are handled as the tokenizer library handles them. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.

    Args:
        cache_dir: The cache directory, which need not exist yet. Tokenizers can share one.
        normalized: A SQL expression for the content that is hashed and counted, such as
            ``trim(text)``. Defaults to the raw text, since any change can alter a count.
    """
    spark = docs.sparkSession
    prepare(spark)
    tokenizer = TokenizerFile.read(tokenizer_path)
    encoder = tokenizer.on_workers(spark)
    cache_path = f"{cache_dir}/tokenizer={tokenizer.version}"

    def read_cache() -> DataFrame:
        return spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        return [np.diff(get_offsets(encoder.get()(to_strings(texts))))]

    texts = docs.selectExpr(DOC_ID, f"{normalized} AS text").selectExpr(
        "*", f"{DIGEST} AS digest", f"CAST(octet_length({TEXT}) AS BIGINT) AS n_bytes"
    )
    doc_keys = staged(texts.drop("text"))
    digests = doc_keys.select("digest").distinct()
    if not files.exists(spark, cache_path):
        doc_keys.selectExpr("digest", "0L AS n_tokens").limit(0).write.mode(
            "append"
        ).parquet(cache_path)
    hits = staged(
        read_cache()
        .join(digests, "digest", "semi")
        .groupBy("digest")
        .agg(*named_exprs(n_tokens="min(n_tokens)"))
    )
    counts = hits.selectExpr("*", "true AS cached")
    missing_digests = staged(digests.join(hits, "digest", "anti"))
    if not missing_digests.isEmpty():
        distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
        misses = distinct_texts.join(missing_digests, "digest", "semi")
        new_counts = staged(
            derive(misses, "text", count_batch_tokens, "n_tokens bigint")
        )
        new_counts.write.mode("append").parquet(cache_path)
        counts = counts.union(new_counts.selectExpr("*", "false"))
    return (
        SaltingPlan.of(doc_keys, "digest")
        .join(doc_keys, counts, by="doc_id")
        .drop("digest")
    )
