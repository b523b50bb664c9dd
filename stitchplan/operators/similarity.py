"""Set similarity join: find all pairs that meet a Jaccard threshold without a cross join.

Each set's tokens are sorted by ascending frequency. Similar sets differ in only a few tokens, so
their first shared token appears early in both (prefix filtering; Xiao et al., 2008). A set is
indexed under every token that could be the first shared one, along with a size bound for matching
sets. Very frequent tokens, such as boilerplate, sort last and so generate no candidate pairs.

Keys that would still generate many pairs are repeatedly extended with the next shared token, as
long as each extension halves the pair count. A bitmap filter prunes most remaining candidates
during the join (Sandes et al., 2020). No step introduces false negatives, so the result is exact.

Sets, keys and pairs all grow with the input, and Spark underestimates their size because it ignores
the rows generated by ``explode``. Sort-merge join hints prevent them from being broadcast.
"""

import math

from pyspark.sql import DataFrame

from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.session import get_shuffle_partitions, get_max_task_rows
from stitchplan.storage.scratch import staged, stored

# Comparing two bitmaps is far cheaper than writing and shuffling another index entry.
_PAIRS_PER_ENTRY = 100

# Sets with too many tokens for a single-word bitmap to be selective also get a wide bitmap.
_TOKENS_PER_WORD = 48
_WIDE_BITMAP_WORDS = 16


def find_similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``id``, a higher ``other_id`` and ``similarity`` for pairs that meet the threshold.

    Args:
        sets: Materialized DataFrame with a unique bigint ``id``, a bigint blocking key ``block``
            within which sets are compared, and ``tokens``, a non-empty array of distinct values.
    """
    other_sets = sets.selectExpr("id AS other_id", "block", "tokens AS other_tokens")
    return (
        generate_candidate_pairs(sets, threshold)
        .distinct()
        .join(sets.hint("merge"), "id")
        .join(other_sets.hint("merge"), ["other_id", "block"])
        .selectExpr("*", "size(array_intersect(tokens, other_tokens)) AS shared")
        .selectExpr("*", "size(tokens) + size(other_tokens) - shared AS either")
        .filter(f"shared >= either * {threshold}")
        .selectExpr("id", "other_id", "shared / either AS similarity")
    )


def generate_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return a superset of the similar pairs (``id`` < ``other_id``), possibly with duplicates."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    sorted_sets = stored(_with_bitmaps(_sort_tokens_by_frequency(sets)))
    initial_entries = sorted_sets.selectExpr(
        "id", "0L AS key", "0 AS passed", "0 AS missed", "0D AS pairs"
    )
    entries = _extend_prefix_keys(initial_entries, sorted_sets, threshold)
    key_stats = _count_key_members(entries)
    index_parts = []
    should_extend = f"pairs > {_PAIRS_PER_ENTRY} * further_entries"
    while not (hot_keys := key_stats.filter(should_extend)).isEmpty():
        hot_entries = entries.join(hot_keys.select("key", "pairs").hint("merge"), "key")
        extended_entries = _extend_prefix_keys(hot_entries, sorted_sets, threshold)
        extended_stats = _count_key_members(extended_entries)
        pair_counts = extended_stats.groupBy("stem", "stem_pairs").agg(
            *named_exprs(pairs="sum(pairs)")
        )
        unimproved_prefixes = stored(
            pair_counts.filter("pairs > stem_pairs / 2").select("stem")
        )
        retained_keys = hot_keys.join(
            unimproved_prefixes.toDF("key").hint("merge"), "key", "semi"
        )
        index_parts.append(
            _build_inverted_index(
                entries,
                key_stats.filter(f"NOT ({should_extend})").unionByName(retained_keys),
            )
        )
        entries = extended_entries
        key_stats = stored(
            extended_stats.join(unimproved_prefixes.hint("merge"), "stem", "anti")
        )
    inverted_index = stored(
        union_by_name(*index_parts, _build_inverted_index(entries, key_stats))
    )
    probe_entries = inverted_index.filter("size <= largest_partner").selectExpr(
        "key",
        "members",
        "struct(size, id) AS small",
        "largest_partner AS small_reach",
        "bitmap AS small_bitmap",
        "wide_bitmap AS small_wide_bitmap",
    )
    return (
        join_in_tiles(probe_entries, inverted_index, "key", "members")
        .filter(_build_bitmap_filter(threshold))
        .filter(
            "small < struct(size, id) AND size <= small_reach AND small.size <= largest_partner"
        )
        .selectExpr("least(small.id, id) AS low", "greatest(small.id, id) AS high")
        .toDF("id", "other_id")
    )


def join_in_tiles(
    df: DataFrame, members: DataFrame, join_key: str, size_col: str
) -> DataFrame:
    """Join ``df`` to ``members`` on ``join_key``, salting hot keys to spread them across tasks.

    Both sides must have ``size_col``, an upper bound on the key's member count. The partition count
    is fixed because Spark would size tasks by the small join input, not the much larger output.
    """
    spark = df.sparkSession
    num_tiles_expr = f"({size_col} - 1) div {math.isqrt(get_max_task_rows(spark))} + 1"
    replicated_df = df.selectExpr(
        "*", f"explode(sequence(0L, {num_tiles_expr} - 1)) AS tile"
    )
    salted_df = members.selectExpr(
        "*", f"pmod(xxhash64(*), {num_tiles_expr}) AS tile"
    ).drop(size_col)
    left, right = (
        side.repartition(get_shuffle_partitions(spark), join_key, "tile")
        for side in (replicated_df, salted_df)
    )
    return left.join(right.hint("merge"), [join_key, "tile"]).drop(
        "tile", join_key, size_col
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    tokens = sets.selectExpr("id", "block", "explode(tokens) AS token")
    tokens = staged(tokens.selectExpr("id", "xxhash64(block, token) AS token"))
    return (
        tokens.join(staged(tokens.groupBy("token").count()), "token")
        .groupBy("id")
        .agg(
            *named_exprs(tokens="sort_array(collect_list(struct(count, token))).token")
        )
    )


def _with_bitmaps(sorted_sets: DataFrame) -> DataFrame:
    """Add bitmap signatures in which each token flips one bit.

    The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
    """
    flip_bit_expr = "bits ^ shiftleft(1L, int(token & 63))"
    update_word_expr = f"IF(pmod(shiftright(token, 6), {_WIDE_BITMAP_WORDS}) = word, {flip_bit_expr}, bits)"
    wide_bitmap_expr = f"""transform(
        sequence(0, {_WIDE_BITMAP_WORDS - 1}), word -> aggregate(tokens, 0L, (bits, token) -> {update_word_expr})
    )"""
    return sorted_sets.selectExpr(
        "*",
        f"aggregate(tokens, 0L, (bits, token) -> {flip_bit_expr}) AS bitmap",
        f"IF(size(tokens) > {_TOKENS_PER_WORD}, {wide_bitmap_expr}, NULL) AS wide_bitmap",
    )


def _build_bitmap_filter(threshold: float) -> str:
    """Build a Hamming distance predicate that every similar pair satisfies.

    The bound is rounded up so floating-point error cannot cause false negatives.
    """
    max_distance = f"ceil((size + small.size) * {(1 - threshold) / (1 + threshold)}D)"
    wide_distance = " + ".join(
        f"bit_count(wide_bitmap[{word}] ^ small_wide_bitmap[{word}])"
        for word in range(_WIDE_BITMAP_WORDS)
    )
    return f"bit_count(bitmap ^ small_bitmap) <= {max_distance} AND coalesce({wide_distance}, 0) <= {max_distance}"


def _extend_prefix_keys(
    entries: DataFrame, sorted_sets: DataFrame, threshold: float
) -> DataFrame:
    """Extend each entry's key with every possible next shared token, or none at the end of the set.

    ``missed`` counts the skipped tokens. The more tokens a set skips, the lower the maximum size of
    a set with which it can still meet the threshold.
    """
    max_skips = f"int(size(tokens) - ceil(size(tokens) * {threshold}))"
    positions = f"sequence(passed, least(passed + {max_skips} - missed, size(tokens)))"
    max_combined_size = f"(size - missed) * (1 + {threshold}BD) div {threshold}BD"
    return staged(
        entries.select("id", "key", "pairs", "passed", "missed")
        .join(sorted_sets.hint("merge"), "id")
        .selectExpr("*", f"explode({positions}) AS position")
        .selectExpr(
            "id",
            "bitmap",
            "wide_bitmap",
            "key AS stem",
            "pairs AS stem_pairs",
            "xxhash64(key, get(tokens, position)) AS key",
            "size(tokens) AS size",
            "least(position + 1, size(tokens)) AS passed",
            "missed + position - passed AS missed",
            f"{max_skips} AS spare",
        )
        .selectExpr("*", f"{max_combined_size} - size AS largest_partner")
    )


def _count_key_members(entries: DataFrame) -> DataFrame:
    """Count members and pairs per key, keeping keys where a member can be a pair's smaller set."""
    aggregates = named_exprs(
        members="count(*)",
        pairs="double(count_if(size <= largest_partner)) * (count(*) - 1)",
        further_entries="sum(spare - missed + 1)",
    )
    return stored(
        entries.groupBy("key", "stem", "stem_pairs")
        .agg(*aggregates)
        .filter("pairs > 0")
    )


def _build_inverted_index(entries: DataFrame, key_stats: DataFrame) -> DataFrame:
    with_counts = entries.join(key_stats.select("key", "members").hint("merge"), "key")
    return with_counts.select(
        "key", "members", "id", "size", "largest_partner", "bitmap", "wide_bitmap"
    )
