import json
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stitchplan.llm.tokens.counts import count_tokens
from stitchplan.llm.tokens.encoders import TokenizerFile, build_encoder
from stitchplan.llm.tokens.word_cache import WordCache
from tests.llm.support import table, get_tokenizer_path

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t.,'sSaeé1-Σя\u00a0\u2003\u0301\x1c\x85İ",
    "  ",
    "the",
    "<|endoftext|>",
]


@cache
def library_encoder(name: str):
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=str(get_tokenizer_path(name))
        ).encode
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def own_encoder(name: str):
    tokenizer_file = TokenizerFile.read(get_tokenizer_path(name))
    return build_encoder(tokenizer_file.suffix, tokenizer_file.content)


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=9
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert own_encoder(name)(texts).to_pylist() == list(
        map(library_encoder(name), texts)
    )


def test_context_dependent_tokenizer_encodes_full_text_without_truncation():
    config = json.loads(get_tokenizer_path(BYTES).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "first line.\nSecond, last"
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    encode = build_encoder(".json", json.dumps(config).encode())
    assert encode([text]).to_pylist() == [expected]


def test_word_cache_reuses_encodings_and_keeps_oldest_entries_when_full():
    cache_misses = []

    def encode_code_points(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[ord(word)] for word in words.to_pylist()], pa.large_list(pa.int32())
        )

    word_cache = WordCache(
        lambda data: range(len(data)), encode_code_points, most_bytes=100
    )
    for text in ("abab", "bacdef", "fa"):
        assert word_cache.encode([text, ""]).to_pylist() == [list(text.encode()), []]
    assert "".join(cache_misses) == "abcdeff"


def test_encodes_and_appends_only_distinct_cache_misses(spark, tmp_path):
    def run_and_get_cache_hits(texts, name=BYTES, **options) -> list[bool]:
        docs_df = table(spark, enumerate(texts))
        counts_df = count_tokens(
            docs_df, get_tokenizer_path(name), str(tmp_path), **options
        )
        return [row.cached for row in sorted(counts_df.collect())]

    def count_cache_entries() -> int:
        return spark.read.parquet(str(tmp_path)).count()

    assert (run_and_get_cache_hits(["one", "one", "two"]), count_cache_entries()) == (
        [False] * 3,
        2,
    )
    assert (
        run_and_get_cache_hits(["two", "three", "three"]),
        count_cache_entries(),
    ) == ([True, False, False], 3)
    assert (
        run_and_get_cache_hits([" one "], normalized="trim(text)"),
        count_cache_entries(),
    ) == ([True], 3)
    assert (run_and_get_cache_hits(["one"], WORDS), count_cache_entries()) == (
        [False],
        4,
    )


def test_duplicate_cache_entries_do_not_duplicate_output_rows(spark, tmp_path):
    docs_df = table(spark, [(1, "some text")])
    count_tokens(docs_df, get_tokenizer_path(BYTES), str(tmp_path))
    (cache_dir,) = map(str, tmp_path.iterdir())
    spark.read.parquet(cache_dir).write.mode("append").parquet(cache_dir)
    assert count_tokens(
        docs_df, get_tokenizer_path(BYTES), str(tmp_path)
    ).collect() == [(1, 9, 2, True)]
