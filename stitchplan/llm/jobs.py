"""Jobs that run each operator with its default settings on a full table from an input folder.

The folder contains ``documents.parquet`` (doc_id, text, lang), ``pages.parquet`` (page_id, url,
html) and ``embeddings.parquet`` (vec_id, embedding, label). Vocabulary files are read from
``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stitchplan.llm.curation.language import identify_language, train_dictionaries
from stitchplan.llm.dedup.embeddings import find_similar_vectors
from stitchplan.llm.dedup.exact import find_duplicates
from stitchplan.llm.dedup.simhash import find_near_duplicates
from stitchplan.llm.tokens.counts import count_tokens
from stitchplan.llm.tokens.packing import chunk_documents, assign_to_sequences
from stitchplan.llm.tokens.sentence_pieces import encode_with_round_trip_check
from stitchplan.llm.web.capture_index import CaptureIndex
from stitchplan.llm.web.main_text import extract_main_text
from stitchplan.llm.web.warc import read_records, resolve_revisits, write_archives
from stitchplan.sources.erp import table_path
from stitchplan.storage.scratch import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MIN_COSINE = 0.98

_IS_HELD_OUT = "(crc32(CAST(doc_id AS STRING)) % 3 <=> 1)"


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    return find_duplicates(_read_table(spark, folder, "documents")).selectExpr(
        "* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = _read_table(spark, folder, "documents")
    return find_near_duplicates(docs, SHINGLE_WORDS, HAMMING_RADIUS).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "kept",
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its group's smallest id."""
    return find_similar_vectors(_read_table(spark, folder, "embeddings"), MIN_COSINE)


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive and index all pages in ``output``, then read back each page's record metadata."""
    pages = _read_table(spark, folder, "pages")
    output = output or new_scratch_path(spark, "archive")
    index = CaptureIndex.build(write_archives(pages, output), f"{output}/index")
    records = read_records(index.lookup(pages)).selectExpr(
        "* EXCEPT (payload)", "CAST(length(payload) AS BIGINT) AS payload_bytes"
    )
    return resolve_revisits(records, "payload_bytes", "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    pages = _read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).selectExpr(
        "*", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    docs = _read_table(spark, folder, "documents")
    texts = docs.selectExpr("doc_id", f"{_IS_HELD_OUT} AS held_out", "text")
    return identify_language(texts, train_language_dictionaries(docs))


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens. ``cache`` defaults to a new, empty folder."""
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    cache = cache or new_scratch_path(spark, "token-counts")
    return count_tokens(
        _read_table(spark, folder, "documents"), tokenizer_path, cache
    ).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def sentence_piece_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    texts = _read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_with_round_trip_check(texts, model_path).selectExpr(
        "*", "CAST(size(ids) AS BIGINT) AS n_tokens"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = chunk_documents(
        _read_table(spark, folder, "documents"), tokenizer_path, SEQUENCE_TOKENS
    )
    checksums = chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    return assign_to_sequences(checksums, SEQUENCE_TOKENS)


def train_language_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Train language dictionaries on the documents outside the holdout set."""
    return train_dictionaries(docs.filter(f"NOT {_IS_HELD_OUT}"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def _read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))
