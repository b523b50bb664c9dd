"""Encoders that match the tokenizer library's token ids exactly, without adding special tokens."""

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from stitchplan.llm.tasks import PerWorker
from stitchplan.llm.tokens.word_cache import WordCache
from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

Encoder = Callable[[list[str]], pa.Array]

_BLANKS, _STOPS = " \n", ".,"
_FAST_PATH_CODEPOINT_LIMIT = 0x530

# Tokenizer pipeline steps that process the two sides of a `_find_word_starts` boundary
# independently and never split a run of letters.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_PRETOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT_PRETOKENIZER, _BYTE_LEVEL | {"use_regex": False}],
)

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizers ``.json`` file or a sentencepiece ``.model`` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | os.PathLike) -> Self:
        """Read a tokenizer file on the driver. Executors receive it with their tasks."""
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"A tokenizer must be a .json or .model file, not {path.name}"
            )
        return cls(path.suffix, path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the file content and library version, as either can change the token ids."""
        library = tokenizers if self.suffix == ".json" else sentencepiece
        release = f"{library.__name__} {library.__version__}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def on_workers(self, spark: SparkSession) -> PerWorker[Encoder]:
        """Return a worker-local encoder for use inside tasks."""
        return PerWorker(spark, build_encoder, self.suffix, self.content)


def build_encoder(suffix: str, content: bytes) -> Encoder:
    """Build a function that encodes texts to token ids, with no truncation, padding or dropout.

    If the config shows that words are encoded independently, token ids are cached per word.
    """
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return partial(_encode_each, processor.encode)
    config = json.loads(content) | {"truncation": None, "padding": None}
    config["model"].pop("dropout", None)
    tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not _supports_wordwise_encoding(config):
        return partial(_encode_each, encode)
    encode_word = _with_fast_path(tokenizer, encode)
    return WordCache(
        _word_starts, lambda words: _encode_each(encode_word, words.to_pylist())
    ).encode


def _encode_each(encode: Callable[[str], list[int]], texts: list[str]) -> pa.Array:
    ids, offsets = array("i"), array("q", [0])
    for text in texts:
        ids.fromlist(encode(text))
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _supports_wordwise_encoding(config: dict) -> bool:
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        in _WORDWISE_PRETOKENIZERS
        and not any(
            token["rstrip"]
            or token["content"].isalpha()
            or set(token["content"]) & set(_BLANKS + _STOPS)
            for token in config.get("added_tokens", [])
        )
    )


def _with_fast_path(
    tokenizer: tokenizers.Tokenizer, encode: Callable
) -> Callable[[str], list[int]]:
    """Wrap ``encode`` to pass words of Latin, Greek or Cyrillic letters directly to the model.

    Normalization and pre-tokenization take most of the library's time, but for such words they
    reduce to a per-character mapping, which is precomputed as a translation table.
    """

    def preprocess(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    candidates = filter(str.isalpha, map(chr, range(_FAST_PATH_CODEPOINT_LIMIT)))
    letters = [letter for letter in candidates if len(preprocess(f"a{letter}")) == 1]
    translation_table = {ord(letter): preprocess(letter)[0] for letter in letters}
    translation_table[ord(" ")] = preprocess(" a")[0].removesuffix("a")
    is_eligible = re.compile(f" ?[{''.join(letters)}]+").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if is_eligible(word):
            return [token.id for token in tokenize(word.translate(translation_table))]
        return encode(word)

    return encode_word


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries in UTF-8 data.

    A word starts at a space or newline after non-whitespace, at a period or comma after a-z, and
    at an A-Z character directly after such a newline.
    """
    is_delimiter = np.zeros(256, bool)
    is_delimiter[list((_BLANKS + _STOPS).encode())] = True
    offsets = np.flatnonzero(is_delimiter[data[2:-1]]) + 2
    before = data[offsets - 1]
    delimiter = data[offsets]
    after = data[offsets + 1]
    prev_bytes = data[offsets - 2].astype("u2") << 8 | before
    after_space = (before <= ord(" ")) | np.isin(
        prev_bytes, _MULTIBYTE_SPACE_SUFFIXES, kind="table"
    )
    is_start = np.where(
        delimiter <= ord(" "), ~after_space, (before >= ord("a")) & (before <= ord("z"))
    )
    is_line_break = (
        is_start & (delimiter == ord("\n")) & (after >= ord("A")) & (after <= ord("Z"))
    )
    return np.concatenate([offsets[is_start], offsets[is_line_break] + 1])
