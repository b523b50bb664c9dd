"""Detect duplicate components, which split stock and demand across catalog entries."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from stitchplan.functions.expressions import named_exprs
from stitchplan.operators.similarity import join_in_tiles, find_similar_pairs
from stitchplan.sources.erp import Source, open_erp
from stitchplan.storage.scratch import stored

_LOWER_CASE = f"translate(component_name, '{ascii_uppercase}', '{ascii_lowercase}')"
_CLEAN_NAME = rf"trim(regexp_replace({_LOWER_CASE}, '[ \t\r\n]+', ' '))"
_TRIGRAMS = """
    array_distinct(transform(
        sequence(0, size(letters) - 3), i -> concat(letters[i], letters[i + 1], letters[i + 2])
    ))
"""


def similar_components(
    spark: SparkSession, source: Source, threshold: float = 0.8
) -> DataFrame:
    """Find component pairs in the same category whose full names have high trigram similarity.

    Names are deduplicated before matching and expanded back to their components afterwards. The
    search is exact, so no pair is missed.
    """
    components = (
        open_erp(spark, source)["component_library"]
        .selectExpr(
            "component_id", "component_category_id AS block", f"{_CLEAN_NAME} AS name"
        )
        .filter("length(name) >= 3")
    )
    names = stored(
        components.groupBy("block", "name")
        .agg(*named_exprs(id="min(component_id)", copies="count(*)"))
        .selectExpr("*", "split(name, '') AS letters")
        .selectExpr("id", "block", "name", "copies", f"{_TRIGRAMS} AS tokens")
    )
    duplicate_names = names.filter("copies > 1")
    name_pairs = find_similar_pairs(names, threshold).union(
        duplicate_names.selectExpr("id", "id", "1D")
    )
    components_by_name = stored(
        names.hint("merge")
        .join(components, ["block", "name"])
        .select("id", "copies", "component_id")
    )

    def expand_to_components(
        pairs: DataFrame, join_key: str, output_column: str
    ) -> DataFrame:
        pairs_with_counts = pairs.join(
            names.selectExpr(f"id AS {join_key}", "copies").hint("merge"), join_key
        )
        return join_in_tiles(
            pairs_with_counts,
            components_by_name.toDF(join_key, "copies", output_column),
            join_key,
            "copies",
        )

    pairs = name_pairs.selectExpr("*", "id = other_id AS same_name")
    return (
        expand_to_components(
            expand_to_components(pairs, "id", "one"), "other_id", "another"
        )
        .filter("NOT same_name OR one < another")
        .selectExpr(
            "least(one, another) AS component_id",
            "greatest(one, another) AS other_id",
            "similarity",
        )
    )
