"""Exact deduplication against a minimal perfect hash index of previously seen texts.

Distinct document digests are looked up in a :class:`DigestIndex`. For an indexed digest, the index
gives the canonical document to keep; unindexed digests form their own groups. A document is only
marked as a duplicate after a byte-for-byte comparison with the canonical text.

Each duplicate group is a single row in the lookup, regardless of its size. Joins back to the
group's rows are salted to handle skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from stitchplan.functions.expressions import named_exprs
from stitchplan.llm.dedup.digest_index import DigestIndex
from stitchplan.llm.documents import DIGEST, DOC_ID, TEXT, filter_documents
from stitchplan.llm.salting import SaltingPlan
from stitchplan.session import prepare
from stitchplan.storage.scratch import new_scratch_path, staged


def index_documents(docs: DataFrame, folder: str) -> DigestIndex:
    """Build a digest index of a corpus in a new folder, for deduplicating later batches."""
    return DigestIndex.build(_compute_digests(docs), folder)


def find_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Among identical texts, the index's canonical document is kept, falling back to the largest id.
    ``group_size`` counts only rows in ``docs``. Null text is treated as empty and null ids sort
    first. If several rows share both id and text, exactly one is kept. Texts are compared in full,
    other columns are ignored, and empty input produces empty output.

    Args:
        index: Index of previously seen texts. If omitted, the upper half of the ids is indexed
            first and used as the history for the whole table.
        history: Documents referenced by the index, if they are not in ``docs``. A match whose
            canonical text is in neither cannot be verified and is treated as unindexed.
    """
    prepare(docs.sparkSession)
    texts = _compute_digests(docs)
    digests = staged(texts.drop("text"))
    index = index or _index_upper_half(digests)
    salting = SaltingPlan.of(digests, "digest")
    digest_stats = digests.groupBy("digest").agg(
        *named_exprs(last_id="max(doc_id)", group_size="count(*)")
    )
    groups = staged(
        index.lookup(digest_stats).selectExpr(
            "digest",
            "IF(member, winner_id, last_id) AS keep_id",
            "group_size = 1 AND keep_id <=> last_id AS alone",
        )
    )
    unique_docs = groups.filter("alone").selectExpr(
        "keep_id AS doc_id", "keep_id", "1L AS group_size", "true AS kept", "digest"
    )
    candidates = _with_text_variants(
        texts, groups.filter("NOT alone"), history, salting
    )
    return unique_docs.union(_resolve_duplicates(candidates, salting))


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Return the rows that :func:`find_duplicates` keeps, with all columns unchanged."""
    return filter_documents(docs, find_duplicates(docs, index, history).filter("kept"))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        DOC_ID, f"{DIGEST} AS digest", f"CAST({TEXT} AS BINARY) AS text"
    )


def _index_upper_half(digests: DataFrame) -> DigestIndex:
    median_id = digests.agg(percentile_approx("doc_id", 0.5, 100)).first()[0]
    upper_half = digests.filter(col("doc_id") >= lit(median_id))
    return DigestIndex.build(
        upper_half, new_scratch_path(digests.sparkSession, "digest-index")
    )


def _with_text_variants(
    texts: DataFrame, groups: DataFrame, history: DataFrame | None, salting: SaltingPlan
) -> DataFrame:
    """Return the groups' rows with a ``variant`` that holds the text only if it is not canonical."""
    candidates = staged(salting.join(texts, groups, by="doc_id"))
    canonical_docs = candidates.filter("doc_id <=> keep_id").select("digest", "text")
    if history is not None:
        canonical_keys = groups.selectExpr(
            "struct(keep_id AS doc_id, digest) AS locator"
        )
        keyed_history = _compute_digests(history).selectExpr(
            "*", "struct(doc_id, digest) AS locator"
        )
        canonical_docs = canonical_docs.union(
            keyed_history.join(canonical_keys, "locator", "semi").select(
                "digest", "text"
            )
        )
    canonical_texts = staged(
        canonical_docs.groupBy("digest").agg(*named_exprs(original="min(text)"))
    )
    return staged(
        salting.join(candidates, canonical_texts, by="doc_id", how="left").selectExpr(
            "digest",
            "struct(IF(text = original, NULL, text) AS text) AS variant",
            "IF(text = original, struct(keep_id), NULL) AS confirmed",
            """struct(
                doc_id <=> keep_id AS wins, doc_id, monotonically_increasing_id() AS row
            ) AS rank""",
        )
    )


def _resolve_duplicates(candidates: DataFrame, salting: SaltingPlan) -> DataFrame:
    agg_exprs = named_exprs(best="max(rank)", group_size="count(*)")
    variants = staged(candidates.groupBy("digest", "variant").agg(*agg_exprs))
    return salting.join(candidates, variants, by="rank").selectExpr(
        "rank.doc_id",
        "IF(confirmed IS NULL, best.doc_id, confirmed.keep_id) AS keep_id",
        "group_size",
        "rank = best AND (confirmed IS NULL OR rank.wins) AS kept",
        "digest",
    )
