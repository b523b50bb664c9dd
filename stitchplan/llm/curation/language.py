"""Compression-based language identification.

A text compresses best with a dictionary built from its own language. Each dictionary lists a
language's most frequent words and is passed to zstandard as raw content. Running text is unsuitable:
a passage quoted in one language's sample would bias every text containing it toward that language.
"""

import re
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, struct

from stitchplan.functions.expressions import named_exprs
from stitchplan.llm.tasks import PerWorker, derive, to_strings
from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MIN_MARGIN = 0.01

_MAX_LANGUAGES = 500
_WINDOW_BYTES = 2048
_COMPRESSION_LEVEL = 6

# Words end at any non-letter ASCII character. Scripts without spaces are split every 32 characters.
_WORD_PATTERN = r"r'(?:[a-z]|\P{ASCII}){1,32}'"
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_REPEATED_SPACES = re.compile(b"  +")
# Zstandard leaves a window uncompressed unless it saves enough, so unpadded short texts would all tie.
_PADDING = bytes(32)


def train_dictionaries(
    labelled_docs: DataFrame, sample_texts: int = 1000, most_words: int = 8000
) -> dict[str, bytes]:
    """Train a compression dictionary for each ``lang`` that has a ``text`` containing a letter.

    Texts are sampled by hash, so the result is independent of row order and duplicate texts
    count once. Rows with a null in either column are ignored.

    Args:
        sample_texts: Approximate number of distinct texts to sample per language.
        most_words: Maximum number of words per dictionary, selected by document frequency in the
            sample. The most frequent words come last, where back-references are cheapest.

    Raises:
        ValueError: If there are more than 500 languages.
    """
    texts = labelled_docs.filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    ).selectExpr("lang", "text", "xxhash64(text) / pow(2, 64) + 0.5 AS draw")
    fraction_expr = f"greatest({sample_texts} / greatest(approx_count_distinct(draw), 1), min(draw))"
    fractions = (
        texts.groupBy("lang")
        .agg(*named_exprs(share=fraction_expr))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(fractions) > _MAX_LANGUAGES:
        raise ValueError(f"There are more than {_MAX_LANGUAGES} languages")
    if not fractions:
        return {}
    fraction_by_language = create_map(
        *(lit(value) for row in fractions for value in row)
    )
    words_expr = f"array_distinct(regexp_extract_all(lower(text), {_WORD_PATTERN}, 0))"
    rank_expr = "row_number() OVER (PARTITION BY lang ORDER BY count DESC, xxhash64(word), word)"
    top_words = (
        texts.filter(col("draw") <= fraction_by_language[col("lang")])
        .distinct()
        .selectExpr("lang", f"explode({words_expr}) AS word")
        .groupBy("lang", "word")
        .count()
        .selectExpr("lang", f"{rank_expr} AS place", "word")
        .filter(col("place") <= most_words)
    )
    vocabularies = defaultdict(list)
    for language, _, word in sorted(top_words.collect(), reverse=True):
        vocabularies[language].append(word)
    return {
        language: _normalize_text(" ".join(vocabularies[language]))
        for language in sorted(vocabularies)
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each row's language, replacing ``text`` with ``lang_pred``, ``score`` and ``rejected``.

    The prediction is the language with the smallest total compressed size, with ties broken by name.
    Case, ASCII digits and ASCII punctuation are ignored. The score, from 0 to 1, is the fraction of
    bytes saved over the runner-up (or over no dictionary, if there is only one), multiplied by the
    fraction of the text's 2 KiB windows that no other language compresses better. A score below
    ``min_margin`` is rejected: the text is too short, mixes languages or matches none of them.

    A text that is null or has no letters is labelled ``und``, scored 0 and rejected, as is every
    text if there are no dictionaries. Rows are processed independently, without a shuffle. Other
    columns pass through unless they share a name with one of the three output columns.
    """
    classifier = PerWorker(
        docs.sparkSession, _LanguageClassifier, dict(dictionaries), min_margin
    )
    return derive(
        docs,
        "text",
        lambda texts: list(zip(*classifier.get().verdicts(texts), strict=True)),
        "lang_pred string, score double, rejected boolean",
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows rejected by :func:`identify_language`, leaving all columns unchanged."""
    wrapped_docs = docs.select(struct("*").alias("row"), "text")
    return (
        identify_language(wrapped_docs, dictionaries, min_margin)
        .filter("NOT rejected")
        .select("row.*")
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self._min_margin = min_margin
        params = _get_compression_params(
            max(map(len, dictionaries.values()), default=0)
        )
        self._plain = _build_compressor(b"", params)
        self._compressors = {
            lang: _build_compressor(data, params) for lang, data in dictionaries.items()
        }
        self._overhead = len(self._plain.compress(_PADDING))

    def verdicts(self, texts: pa.Array) -> list[tuple[str, float, bool]]:
        """Return a ``(language, score, rejected)`` tuple for each text."""
        return [self._verdict(text) for text in to_strings(texts)]

    def _verdict(self, text: str) -> tuple[str, float, bool]:
        if not self._compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        windows = _split_into_windows(_normalize_text(text))

        def get_compressed_sizes(compressor: zstandard.ZstdCompressor) -> list[int]:
            return [
                max(len(compressor.compress(window)) - self._overhead, 1)
                for window in windows
            ]

        sizes_by_lang = {
            lang: get_compressed_sizes(compressor)
            for lang, compressor in self._compressors.items()
        }
        (best_size, language), *runners_up = sorted(
            (sum(sizes), lang) for lang, sizes in sizes_by_lang.items()
        )
        savings = max(
            1
            - best_size
            / (
                runners_up[0][0]
                if runners_up
                else sum(get_compressed_sizes(self._plain))
            ),
            0.0,
        )
        sizes_by_window = zip(
            sizes_by_lang[language], *sizes_by_lang.values(), strict=True
        )
        margin = (
            savings
            * sum(size == min(all_sizes) for size, *all_sizes in sizes_by_window)
            / len(windows)
        )
        return language, margin, margin < self._min_margin


def _normalize_text(text: str) -> bytes:
    return _REPEATED_SPACES.sub(
        b" ", f" {text.lower()} ".encode().translate(_WORD_TRANSLATION_TABLE)
    )


def _split_into_windows(data: bytes) -> list[bytes]:
    """Split into windows and deduplicate the words in each, so a text isn't its own dictionary."""
    chunks = (
        data[offset : offset + _WINDOW_BYTES]
        for offset in range(0, len(data), _WINDOW_BYTES)
    )
    return [
        b" ".join([b"", *dict.fromkeys(chunk.split()), _PADDING]) for chunk in chunks
    ]


def _get_compression_params(
    dictionary_size: int,
) -> zstandard.ZstdCompressionParameters:
    """Return parameters shared by all languages, or zstandard would search smaller dictionaries harder."""
    return zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_WINDOW_BYTES,
        dict_size=dictionary_size,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )


def _build_compressor(
    dictionary_data: bytes, params: zstandard.ZstdCompressionParameters
) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_data, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
