"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and processes the full output of the previous stage. All
but the last only filter rows and preserve the input columns, whatever their names. Empty input
produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stitchplan.llm import jobs
from stitchplan.llm.curation.language import drop_unidentified
from stitchplan.llm.dedup.exact import drop_exact_duplicates
from stitchplan.llm.dedup.simhash import drop_near_duplicates
from stitchplan.llm.tokens.packing import (
    assemble_sequences,
    chunk_documents,
    assign_to_sequences,
)
from stitchplan.session import build_session
from stitchplan.sources.erp import table_path
from stitchplan.storage.scratch import staged


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents with no identifiable language, including null texts and those with no letters.

    Language dictionaries are trained on the input's ``lang`` labels. Unlabeled documents can still
    pass the filter, but if no document is labeled, the result is empty.
    """
    return drop_unidentified(docs, jobs.train_language_dictionaries(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text counts as empty; null ids rank lowest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row per cluster of SimHash near-duplicates, choosing the smallest non-null id."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.HAMMING_RADIUS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize, chunk and pack documents into sequences. A null text becomes a single end token."""
    chunks = chunk_documents(
        docs, jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER), jobs.SEQUENCE_TOKENS
    )
    with_checksum = chunks.selectExpr("*", "crc32(ids) AS ids_crc32")
    return assign_to_sequences(with_checksum, jobs.SEQUENCE_TOKENS).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``<folder>/documents.parquet``, passing each result on as Parquet."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, folder)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the sequences, one Parquet row each"
    )
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.tables)).write.parquet(
        options.output
    )
