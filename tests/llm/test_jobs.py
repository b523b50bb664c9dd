"""Tests for the jobs and the corpus pipeline on sample and empty tables."""

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from stitchplan.llm import jobs, statements
from stitchplan.llm.curation.licenses import scan_licenses
from stitchplan.storage.scratch import staged
from tests.llm.support import table

TABLES = ("documents", "pages", "embeddings")
SQL_BY_JOB = {
    jobs.exact_copies: statements.EXACT_DUPLICATES_SQL,
    jobs.archived_pages: statements.ARCHIVED_PAGES_SQL,
    jobs.similar_embeddings: statements.SIMILAR_EMBEDDINGS_SQL,
}
JOBS = [
    corpus_pipeline.run,
    *SQL_BY_JOB,
    jobs.simhash_groups,
    jobs.main_texts,
    jobs.predicted_languages,
    jobs.token_counts,
    jobs.sentence_piece_ids,
    jobs.packed_pieces,
]


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def documents(sample) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


def test_empty_tables_produce_empty_results(spark, sample, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{sample}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS))
    empty_files_df = table(
        spark, [], "doc_id bigint, repo string, path string, text string"
    )
    assert scan_licenses(empty_files_df).collect() == []
