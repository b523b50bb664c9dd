"""SentencePiece encoding (using a batched Viterbi pass) and decoding.

A unigram model scores each piece with its log probability. A BPE model has no such scores, so the
pass follows the transitions from :mod:`.merges` and produces the same ids as applying the merges.
The sentencepiece library is only used to load the model and normalize the text. Encoding and
decoding both work row by row, with no shuffle.
"""

import os
import re
from functools import cached_property
from itertools import pairwise, takewhile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from stitchplan.llm.tasks import PerWorker, derive, get_offsets, to_strings
from stitchplan.llm.tokens.merges import MergeRules
from stitchplan.llm.tokens.viterbi import NO_PIECE, Segmenter
from stitchplan.llm.tokens.word_cache import WordCache
from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

# SentencePiece conventions: the space marker, and the penalty for an unknown character relative
# to the lowest-scoring piece.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_texts(
    df: DataFrame,
    model_path: str | os.PathLike,
    input_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Replace ``input_col`` with its piece ids in ``output_col``, without BOS or EOS tokens.

    Null and empty texts have no ids, and long texts are not truncated. An out-of-vocabulary
    character becomes its byte pieces, or the unknown piece if the model has no byte fallback. Rows
    are encoded independently, so duplicate rows get identical ids. An existing ``output_col`` is
    replaced, and other columns pass through.

    Raises:
        ValueError: If :class:`SentencePieceModel` doesn't support the model.
    """
    model = _broadcast_model(df, model_path)
    return derive(
        df,
        input_col,
        lambda texts: [model.get().encode(to_strings(texts))],
        f"{output_col} array<int>",
    )


def encode_with_round_trip_check(
    df: DataFrame, model_path: str | os.PathLike
) -> DataFrame:
    """Encode like :func:`encode_texts` and add ``round_trip``, true if the ids decode to the text.

    Encoding and decoding share one Python worker, whereas chaining two steps would need two.
    """
    model = _broadcast_model(df, model_path)

    def encode_and_verify(column: pa.Array) -> tuple[pa.Array, list[bool]]:
        texts = to_strings(column)
        ids = model.get().encode(texts)
        return ids, list(map(str.__eq__, texts, model.get().decode(ids)))

    return derive(df, "text", encode_and_verify, "ids array<int>, round_trip boolean")


def decode_ids(
    df: DataFrame,
    model_path: str | os.PathLike,
    input_col: str = "ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode the piece ids in ``input_col`` and add the text as ``output_col``.

    The result is the normalized text, in which a literal U+2581 has become a space. Null arrays,
    null ids and control pieces decode to the empty string. Out-of-range ids decode to the unknown
    piece's text, and each byte piece that isn't part of a valid character decodes to U+FFFD.
    """
    model = _broadcast_model(df, model_path)
    return derive(
        df,
        input_col,
        lambda ids: [model.get().decode(ids)],
        f"{output_col} string",
        keep_source=True,
    )


class SentencePieceModel:
    """A unigram or byte-pair model that marks spaces in front and has no user-defined pieces."""

    def __init__(self, content: bytes):
        self._model = model = model_format.ModelProto.FromString(content)
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._unknown = self._processor.unk_id()
        self._ids = {
            entry.piece: piece_id
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == entry.NORMAL
        }
        trainer_spec = model.trainer_spec
        self._is_byte_pair = trainer_spec.model_type == trainer_spec.BPE
        if trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE):
            raise ValueError("Only unigram and byte-pair models are supported")
        if any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self._ids):
            raise ValueError(
                "Models whose pieces reach beyond a word are not supported"
            )
        if self._is_byte_pair and not self._ids.keys() >= set("".join(self._ids)):
            raise ValueError(
                "Every character of a byte-pair piece must be a piece itself"
            )

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text to a list of piece ids."""
        return self._cache.encode([self._processor.normalize(text) for text in texts])

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of piece ids to text."""
        ids = ids.fill_null([])
        flat_ids = ids.flatten()
        valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._model.pieces))
        )
        surfaces = self._surfaces.take(pc.if_else(valid, flat_ids, self._unknown))
        offsets = get_offsets(ids) - get_offsets(ids)[0]
        return [self._text(surfaces[start:stop]) for start, stop in pairwise(offsets)]

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(_find_word_starts, self._encode_words)

    @cached_property
    def _segmenter(self) -> Segmenter:
        scores = np.array([entry.score for entry in self._model.pieces])
        if self._is_byte_pair:
            rules = MergeRules(self._ids, costs=-scores)
            zero_scores = np.zeros(len(scores))
            return Segmenter(
                rules.reachable, zero_scores, self._unknown, rules.stay_apart
            )
        scores[self._unknown] = scores.min() - _UNKNOWN_PENALTY
        return Segmenter(self._ids, scores, self._unknown)

    @cached_property
    def _joinable(self) -> pa.Array:
        """The code point bigrams that occur in at least one piece."""
        bigrams = {pair for piece in self._ids for pair in pairwise(piece)}
        return pa.array(
            [ord(left) << 32 | ord(right) for left, right in bigrams], pa.int64()
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            [self._processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        def get_surface(entry) -> bytes:
            if entry.type == entry.BYTE:
                return bytes.fromhex(entry.piece[3:5])
            if entry.type == entry.UNKNOWN:
                return self._model.trainer_spec.unk_surface.encode()
            return b"" if entry.type == entry.CONTROL else entry.piece.encode()

        return pa.array(map(get_surface, self._model.pieces), pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word to a list of piece ids.

        Words are first split at positions that no piece can span, which keeps segments short in
        scripts written without spaces.
        """
        text = "".join(words.to_pylist())
        codepoints = np.frombuffer(text.encode("utf-32-le"), "<u4")
        offsets = np.append(0, np.cumsum(pc.utf8_length(words)))
        bigrams = codepoints[:-1].astype("i8") << 32 | codepoints[1:]
        split_points = np.flatnonzero(pc.invert(pc.is_in(bigrams, self._joinable))) + 1
        pieces = self._segmenter.split(codepoints, np.union1d(offsets, split_points))
        is_unknown = pieces == self._unknown
        repeats = (pieces != NO_PIECE).astype("i8")
        if self._model.trainer_spec.byte_fallback:
            unknown_bytes = [
                text[index].encode() for index in np.flatnonzero(is_unknown)
            ]
            repeats[is_unknown] = list(map(len, unknown_bytes))
            ids = np.repeat(pieces, repeats)
            ids[ids == self._unknown] = self._byte_ids[
                np.frombuffer(b"".join(unknown_bytes), "u1")
            ]
        else:
            repeats[
                np.setdiff1d(
                    np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
                )
            ] = 0
            ids = np.repeat(pieces, repeats)
        return pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(repeats))[offsets], ids
        )

    def _text(self, surfaces: pa.Array) -> str:
        """Decode piece surfaces, which are contiguous in one buffer, to a string.

        A leading space marker is dropped if the model adds a dummy prefix or trims whitespace.
        """
        spec = self._model.normalizer_spec
        offsets = get_offsets(surfaces)
        start = 0
        if spec.remove_extra_whitespaces:
            blanks = takewhile(
                lambda s: s.as_py() in (b"", _SPACE_MARKER.encode(), None), surfaces
            )
            start = len(list(blanks))
        data = surfaces.buffers()[2][offsets[start] : offsets[-1]].to_pybytes()
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = _INVALID_BYTE_PATTERN.sub(
                "\ufffd", data.decode(errors="surrogateescape")
            )
        if spec.add_dummy_prefix or spec.remove_extra_whitespaces:
            text = text.removeprefix(_SPACE_MARKER)
        return text.replace(_SPACE_MARKER, " ")


def _broadcast_model(
    df: DataFrame, path: str | os.PathLike
) -> PerWorker[SentencePieceModel]:
    """Broadcast the model, loading it on the driver first to fail fast if it is unsupported."""
    content = Path(path).read_bytes()
    SentencePieceModel(content)
    return PerWorker(df.sparkSession, SentencePieceModel, content)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset at which each run of space markers starts."""
    first, second, third = _SPACE_MARKER.encode()
    offsets = np.flatnonzero(data[:-2] == first)
    offsets = offsets[(data[offsets + 1] == second) & (data[offsets + 2] == third)]
    return offsets[np.diff(offsets, prepend=-1) != 3]
