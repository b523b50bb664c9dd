"""Per-file license detection for source trees, implemented entirely in Spark SQL.

Passages that mention licensing are matched to templates by the cosine similarity of sparse TF-IDF
vectors over unigrams and bigrams. A file without its own license inherits one from the nearest
enclosing directory with a license file.

Texts are read once. Only passages containing a legal keyword are kept, and they are deduplicated
before scoring. IDF weights are computed from the templates alone, so a file's license never
depends on unrelated files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from stitchplan.functions.expressions import literal, named_exprs, is_in
from stitchplan.llm.curation.license_templates import RIGHTS_RESERVED, TEMPLATES
from stitchplan.llm.documents import DOC_ID
from stitchplan.llm.salting import SaltingPlan
from stitchplan.session import prepare
from stitchplan.storage.scratch import staged

UNRECOGNIZED = "NOASSERTION"

_MAX_TEMPLATE_CHARS = 8_000_000

# Stop words that often surround a license name but don't help identify the license.
_BOILERPLATE_WORDS = (
    """a an are available code content distributed file identifier is it later licence
    licenced license licensed of only or program project released software spdx terms the this under
    v version work""".split()
)

_LEGAL_KEYWORD_PATTERN = literal(
    r"(?i)licen[cs]|copyright|rights reserved|public domain|ed under|cc0"
)
_LICENSE_FILE_PATTERN = literal(
    r"(?i)(^|/)(\w+-)?((un)?licen[cs]e|copying)(-[\w.-]+|\.(txt|md|rst|lesser|lib))?$"
)
_PARAGRAPH_BREAK_PATTERN = literal(r"\n[^\p{L}\p{N}\n]*+\n")
_SENTENCE_BREAK_PATTERN = literal(r"(?<=[.!?])\s[\s#*/;%-]*+(?=\p{Lu})")
_SENTENCE_OR_LINE_BREAK_PATTERN = literal(r"\n|(?<=[.!?])\s++(?=\p{Lu})")
_COMMENT_PATTERN = literal(
    r"(?m)(?s:/\*.*?(?:\*/|\z))|(?:^[ \t]*+(?:#|//|--|;|%).*+\R?)++"
)
_VERSION_AFFIX_PATTERN = literal(r"v(?=\d)|(?<=\d)\.0\b")
_WORD_PATTERN = literal(r"\p{L}++|\d++(?:\.\d++)?")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.7,
) -> DataFrame:
    """Detect the applicable license for each row of ``doc_id``, ``repo``, ``path`` and ``text``.

    The result has the first three columns plus ``license``, ``similarity``, ``origin`` (``own`` or
    ``inherited``) and the ``license_path`` where it was found, all null if no license applies.
    A license file that matches no template yields ``NOASSERTION`` and overrides those in ancestor
    directories. Licenses from multiple license files in one directory are combined with ``AND``.

    Comments, paragraphs and sentences are scanned throughout the text, regardless of its length.
    Matches are ranked by longest template, then highest similarity, then name. "All rights reserved"
    applies only if nothing else matches. A null or empty text has no license of its own, a null
    path inherits no license, and null repos are treated as a single repo. Duplicate rows get
    identical results, other columns are ignored, and empty input gives empty output.

    Args:
        templates: ``(license, text)`` pairs, with at most 8 million characters of text in total.
        threshold: Minimum cosine similarity for a passage to match a template.
    """
    spark = files.sparkSession
    prepare(spark)
    parsed_files = staged(_with_passages(files))
    passages = parsed_files.selectExpr(
        "file", "explode(passages) AS passage"
    ).selectExpr("*", "unhex(sha2(passage, 256)) AS id")
    matches = _match_templates(
        passages.select("id", "passage").distinct(), templates, threshold
    )
    best_matches = (
        SaltingPlan.of(passages, "id")
        .join(passages, staged(matches), by="file")
        .groupBy("file")
        .agg(
            *named_exprs(
                best="min(struct(reserved, -size AS size, -similarity AS gap, license))"
            )
        )
        .selectExpr("file", "best.license", "-best.gap AS similarity")
    )
    own_license_expr = f"""IF(
        license IS NOT NULL OR is_license_file,
        struct(coalesce(license, '{UNRECOGNIZED}') AS license, similarity, path AS license_path),
        NULL
    )"""
    scanned_files = staged(
        parsed_files.join(best_matches, "file", "left").selectExpr(
            "doc_id",
            "repo",
            "path",
            "directory",
            "is_license_file",
            f"{own_license_expr} AS own",
        )
    )
    salting = SaltingPlan.of(scanned_files, "directory")
    return salting.join(
        scanned_files,
        _resolve_inherited_licenses(scanned_files),
        by="doc_id, path",
        how="left",
    ).selectExpr(
        "doc_id",
        "repo",
        "path",
        "coalesce(own, inherited).license AS license",
        "coalesce(own, inherited).similarity AS similarity",
        "nvl2(own, 'own', nvl2(inherited, 'inherited', NULL)) AS origin",
        "coalesce(own, inherited).license_path AS license_path",
    )


def _with_passages(files: DataFrame) -> DataFrame:
    """Add each file's directory and extract the passages that contain a legal keyword."""
    candidates_expr = f"""concat(
        IF(is_license_file, array(text), array()),
        regexp_extract_all(text, {_COMMENT_PATTERN}, 0),
        split(text, {_PARAGRAPH_BREAK_PATTERN}),
        split(text, {_SENTENCE_BREAK_PATTERN}),
        split(text, {_SENTENCE_OR_LINE_BREAK_PATTERN})
    )"""
    passages_expr = f"array_distinct(filter({candidates_expr}, passage -> passage RLIKE {_LEGAL_KEYWORD_PATTERN}))"
    folders_expr = "array_remove(regexp_extract_all(path, '([^/]++)/'), '.')"
    return files.selectExpr(
        DOC_ID,
        "repo",
        "path",
        "text",
        f"(path RLIKE {_LICENSE_FILE_PATTERN}) IS TRUE AS is_license_file",
    ).selectExpr(
        "* EXCEPT (text)",
        "monotonically_increasing_id() AS file",
        f"struct(repo, {folders_expr} AS folders) AS directory",
        f"IF(text RLIKE {_LEGAL_KEYWORD_PATTERN}, {passages_expr}, array()) AS passages",
    )


def _compute_term_frequencies(passages: DataFrame) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of the unigrams and bigrams in each ``passage``."""
    normalized_expr = f"regexp_replace(lower(passage), {_VERSION_AFFIX_PATTERN}, ' ')"
    words_expr = f"regexp_extract_all({normalized_expr}, {_WORD_PATTERN}, 0)"
    bigrams_expr = "zip_with(words, slice(words, 2, size(words)), (word, next) -> word || ' ' || next)"
    terms = passages.selectExpr(
        "* EXCEPT (passage)",
        f"filter({words_expr}, w -> NOT {is_in('w', _BOILERPLATE_WORDS)}) AS words",
    ).selectExpr(
        "* EXCEPT (words)",
        f"explode(concat(words, array_compact({bigrams_expr}))) AS term",
    )
    return terms.groupBy(*terms.columns).agg(*named_exprs(tf="1 + ln(count(*))"))


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each term's ``idf`` and ``postings``, which hold its L2-normalized weight per template."""
    if not 0 < sum(len(text) for _, text in templates) <= _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must have from 1 to {_MAX_TEMPLATE_CHARS} characters"
        )
    rows_sql = ", ".join(
        f"struct({template_id}, {literal(license_id)}, {literal(text)})"
        for template_id, (license_id, text) in enumerate(templates)
    )
    templates_df = spark.range(0, 1, 1, 1).selectExpr(
        f"inline(array({rows_sql})) AS (id, license, passage)"
    )
    return (
        _compute_term_frequencies(templates_df.coalesce(1))
        .selectExpr(
            "*", f"{_idf_expr(templates, 'count(*) OVER (PARTITION BY term)')} AS idf"
        )
        .selectExpr("*", "sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY id)) AS size")
        .selectExpr("*", "id AS template", "tf * idf / size AS weight")
        .groupBy("term", "idf")
        .agg(
            *named_exprs(
                postings="collect_list(struct(template, license, size, weight))"
            )
        )
    )


def _idf_expr(templates: Sequence, doc_frequency: str) -> str:
    return f"(1 + ln({len(templates) + 1} / (1 + {doc_frequency})))"


def _match_templates(
    passages: DataFrame, templates: Sequence, threshold: float
) -> DataFrame:
    """Return the most similar template for each passage, if any meets the threshold.

    Each term is joined only to the templates that contain it. Out-of-vocabulary terms contribute
    only to a passage's norm, which keeps prose that merely mentions a license from matching.
    """
    inverted_index = broadcast(_build_inverted_index(passages.sparkSession, templates))
    weighted_terms = (
        _compute_term_frequencies(passages.repartition("id"))
        .join(inverted_index, "term", "left")
        .selectExpr(
            "id",
            "postings",
            f"tf * coalesce(idf, {_idf_expr(templates, '0')}) AS value",
        )
        .selectExpr("*", "sqrt(sum(value * value) OVER (PARTITION BY id)) AS length")
    )
    return (
        weighted_terms.selectExpr("id", "value / length AS value", "inline(postings)")
        .groupBy("id", "template", "license", "size")
        .agg(*named_exprs(similarity="round(sum(value * weight), 9)"))
        .filter(col("similarity") >= threshold)
        .groupBy("id")
        .agg(
            *named_exprs(
                best="min(struct(-similarity AS gap, license, round(size, 9) AS size))"
            )
        )
        .selectExpr("id", "best.license", "best.size", "-best.gap AS similarity")
        .withColumn("reserved", col("license") == RIGHTS_RESERVED)
    )


def _resolve_inherited_licenses(scanned_files: DataFrame) -> DataFrame:
    """Resolve each directory's license from its own license files or the nearest ancestor with any."""
    combined_license_expr = """struct(
        array_join(sort_array(collect_set(own.license)), ' AND ') AS license,
        min(own.similarity) AS similarity,
        min(path) AS license_path
    )"""
    licensed_dirs = (
        scanned_files.filter("is_license_file")
        .groupBy("directory")
        .agg(*named_exprs(terms=combined_license_expr))
    )
    ancestors = staged(
        scanned_files.filter("path IS NOT NULL")
        .select("directory")
        .distinct()
        .selectExpr("*", "explode(sequence(0, size(directory.folders))) AS depth")
        .selectExpr(
            "*",
            "struct(directory.repo, slice(directory.folders, 1, depth) AS folders) AS ancestor",
        )
    )
    return (
        SaltingPlan.of(ancestors, "ancestor")
        .join(ancestors, licensed_dirs.toDF("ancestor", "terms"), by="directory")
        .groupBy("directory")
        .agg(*named_exprs(inherited="max_by(terms, depth)"))
    )
