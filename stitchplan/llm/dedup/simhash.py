"""Near-duplicate text detection using SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Identical fingerprints collapse into a single node, so a
large duplicate group costs no more to search than one document.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stitchplan.functions.expressions import named_exprs
from stitchplan.llm.dedup.hamming import build_hamming_forest
from stitchplan.llm.dedup.linking import with_component_minimum
from stitchplan.llm.documents import DIGEST, DOC_ID, filter_documents
from stitchplan.llm.salting import SaltingPlan
from stitchplan.llm.tasks import to_utf8_bytes, derive
from stitchplan.session import prepare, register_pickle_by_value
from stitchplan.storage.scratch import staged

register_pickle_by_value(__name__)

_SEED = 42
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)
_RANK = "struct(doc_id IS NULL AS nameless, doc_id, digest)"


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``digest``, bigint ``fingerprint``, ``component_id`` and ``kept`` per row.

    Fingerprints are linked if their Hamming distance is at most ``radius``, and ``component_id``
    is the smallest id in the connected component. That document is kept; null ids sort last, and
    the digest breaks ties between texts that share an id. Duplicate rows get identical results.
    Null and blank texts have fingerprint zero and are linked like any other. Texts are hashed in
    full, other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        values = [fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)]
        return [np.array(values, "u8").view("i8")]

    prepare(docs.sparkSession)
    texts = docs.selectExpr(DOC_ID, f"{DIGEST} AS digest", "text")
    fingerprints = staged(
        derive(texts, "text", compute_fingerprints, "fingerprint bigint")
    )
    nodes = staged(
        fingerprints.groupBy("fingerprint").agg(*named_exprs(value=f"min({_RANK})"))
    )
    groups = with_component_minimum(
        nodes.toDF("node", "value"), build_hamming_forest(nodes, radius)
    )
    canonical_docs = staged(
        groups.selectExpr("node AS fingerprint", "minimum AS leader")
    )
    labelled = SaltingPlan.of(fingerprints, "fingerprint").join(
        fingerprints, canonical_docs, by="doc_id, digest"
    )
    return labelled.selectExpr(
        *fingerprints.columns,
        "leader.doc_id AS component_id",
        f"leader = {_RANK} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return one row per :func:`find_near_duplicates` group, with all columns unchanged."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words, radius).filter("kept")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` is treated as a single shingle.
    """
    bit_counts, num_shingles = np.zeros(64, "i8"), 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view("u1"), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype="i4")
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"), "little"
    )


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles in chunks to avoid holding all the words of a long text in memory."""
    words, num_words = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        new_words = chunk[0].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + new_words
        num_words += len(new_words)
        yield map(
            b" ".join,
            zip(*(words[start:] for start in range(shingle_words)), strict=False),
        )
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(words)])
