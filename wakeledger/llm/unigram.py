"""SentencePiece encoding and decoding, using the most likely segmentation under a unigram model.

Both are column transformations that need no shuffle. Each task segments a distinct word only once.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import sentencepiece_model_pb2 as model_format

from wakeledger.llm.tables import (
    column,
    limit_arrow_batch_size,
    pack_columns,
    resolve_tokenizer_path,
    unpack_columns,
)
from wakeledger.llm.trie import DoubleArrayTrie
from wakeledger.llm.words import (
    MemoizedFunction,
    to_list_array,
    parent_indices,
    to_byte_buffer,
)

SPACE_MARKER = "\u2581"
UNKNOWN_SURFACE = " \u2047 "

# An out-of-vocabulary character scores this much lower than the least likely piece.
FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry.

    ``kind`` is ``normal``, ``byte`` (formatted like ``<0x0A>``), ``control`` or ``unknown``.
    """

    text: str
    log_score: float = 0.0
    kind: str = "normal"

    def surface(self) -> bytes:
        if self.kind == "byte":
            return bytes.fromhex(self.text[3:5])
        surface_by_kind = {
            "normal": self.text.replace(SPACE_MARKER, " "),
            "unknown": UNKNOWN_SURFACE,
        }
        return surface_by_kind.get(self.kind, "").encode()


def read_pieces(path: str) -> tuple[list[Piece], bool]:
    """Read a SentencePiece model file and return its pieces and whether it prepends a space.

    BPE models store ranks instead of probabilities, so their log scores are derived with Zipf's law.
    """
    model = model_format.ModelProto.FromString(
        Path(resolve_tokenizer_path(path)).read_bytes()
    )
    types = model_format.ModelProto.SentencePiece
    kinds = {types.NORMAL: "normal", types.USER_DEFINED: "normal"}
    kinds |= {types.BYTE: "byte", types.UNKNOWN: "unknown"}
    scores = [piece.score for piece in model.pieces]
    if model.trainer_spec.model_type == model_format.TrainerSpec.BPE:
        ranks = range(1, len(scores) + 1)
        harmonic_sum = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * harmonic_sum) for rank in ranks]
    pieces = [
        Piece(piece.piece, score, kinds.get(piece.type, "control"))
        for piece, score in zip(model.pieces, scores)
    ]
    return pieces, model.normalizer_spec.add_dummy_prefix


class UnigramModel:
    """A unigram tokenizer with byte fallback, whose pieces do not cross word boundaries.

    Text is not normalized, so the round trip is lossless, even for text that contains the space
    marker itself.
    """

    def __init__(self, pieces: Sequence[Piece], leading_space: bool = True):
        normal_vocab, byte_vocab = (
            {
                piece.surface(): piece_id
                for piece_id, piece in enumerate(pieces)
                if piece.kind == kind
            }
            for kind in ("normal", "byte")
        )
        if len(byte_vocab) != 256:
            raise ValueError("the vocabulary needs a piece for each of the 256 bytes")
        if any(b" " in surface.lstrip(b" ") for surface in normal_vocab):
            raise ValueError("a piece may hold space markers only at its start")
        self.leading_space = leading_space
        self._trie = DoubleArrayTrie(normal_vocab)
        self._byte_ids = np.array(
            [byte_vocab[bytes([byte])] for byte in range(256)], np.int32
        )
        self._scores = np.array([piece.log_score for piece in pieces])
        fallback_score = (
            self._scores[list(normal_vocab.values())].min(initial=0) - FALLBACK_PENALTY
        )
        self._scores[self._byte_ids] = np.where(
            np.arange(256) >> 6 == 2, 0, fallback_score
        )
        self._surfaces = pa.array(
            [*map(Piece.surface, pieces), UNKNOWN_SURFACE.encode()]
        )

    @classmethod
    def from_file(cls, path: str) -> "UnigramModel":
        return cls(*read_pieces(path))

    def _lattice(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every matching piece.

        Characters with no piece of their own get byte fallback edges.
        """
        start, end, piece_ids = self._trie.matches(data, limits)
        char_idx = np.cumsum(data >> 6 != 2)
        has_piece = np.zeros(len(data) + 1, bool)
        has_piece[char_idx[start[char_idx[start] == char_idx[end - 1]]]] = True
        fallback_idx = np.flatnonzero(~has_piece[char_idx])
        fallback_edges = (
            fallback_idx,
            fallback_idx + 1,
            self._byte_ids[data[fallback_idx]],
        )
        return tuple(map(np.concatenate, zip((start, end, piece_ids), fallback_edges)))

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids on each word's best path, using Viterbi search vectorized over words.

        Every path goes through the cut points, the positions that no piece spans. The search
        restarts at each one, so the step count is bounded by the longest gap between cut points
        rather than by word length.
        """
        data, offsets = to_byte_buffer(words)
        start, end, piece_ids = self._lattice(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        positions = np.arange(len(data) + 1)
        max_end = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_end, start + 1, end)
        is_cut_point = np.maximum.accumulate(max_end) <= positions
        cut_points = np.flatnonzero(is_cut_point)
        depth = start - cut_points[parent_indices(np.diff(cut_points))][start]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )

        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        for step, edges in enumerate(np.split(order, np.cumsum(np.bincount(depth)))):
            score = self._scores[piece_ids[edges]] + (
                best_scores[start[edges]] if step else 0
            )
            is_better = score > best_scores[end[edges]]
            best_scores[end[edges[is_better]]], backpointers[end[edges[is_better]]] = (
                score[is_better],
                edges[is_better],
            )

        on_path = np.zeros(len(data) + 1, bool)
        cursors = cut_points[1:]
        while len(cursors):
            on_path[cursors] = True
            cursors = start[backpointers[cursors]]
            cursors = cursors[~is_cut_point[cursors]]
        return to_list_array(
            piece_ids[backpointers[on_path]], np.cumsum(on_path)[offsets]
        )

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_segmenter = MemoizedFunction(self.segment)
        for texts in batches:
            if self.leading_space:
                prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
                texts = pc.if_else(
                    pc.equal(pc.binary_length(texts), 0), texts, prefixed
                )
            data, offsets = to_byte_buffer(texts)
            yield cached_segmenter.token_ids(
                data, offsets, (data == 32) & (np.roll(data, 1) != 32)
            )

    def decode(self, ids: pa.Array) -> pa.Array:
        unknown_id = len(self._surfaces) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = ids.offsets.to_numpy()
        joined = pc.binary_join(
            to_list_array(surfaces, offsets - offsets[0]), b""
        ).to_pylist()
        prefix = b" " if self.leading_space else b""
        texts = [text.removeprefix(prefix).decode(errors="replace") for text in joined]
        return pa.array(texts, pa.string())


def encode(
    docs: DataFrame, model: UnigramModel, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Encode each text as piece ids in ``ids_col``, overwriting any existing column of that name.

    Null and empty texts produce no ids. Ties between equally likely paths are broken in favor of the
    longest final piece. Rows are processed independently, so duplicates are preserved and empty
    input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.encode(batches)

    ids = arrow_udf(encode_batches, "array<int>")(column(text_col))
    return limit_arrow_batch_size(docs).withColumn(ids_col, ids)


def decode(
    df: DataFrame, model: UnigramModel, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each row's ids into ``text_col``, overwriting any existing column of that name.

    Space markers become spaces, byte pieces are concatenated, and control pieces are dropped. A null
    array decodes to an empty string, null or out-of-range ids to the unknown piece, and invalid
    UTF-8 bytes to replacement characters.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    text = arrow_udf(decode_batch, "string")(column(ids_col))
    return limit_arrow_batch_size(df).withColumn(text_col, text)


def round_trip(
    docs: DataFrame, model: UnigramModel, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` columns, equivalent to ``encode`` then ``decode`` in a single UDF."""

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in model.encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, model.decode(ids)], ["ids", "decoded"]
            )

    result = arrow_udf(encode_and_decode, "ids array<int>, decoded string")(
        column(text_col)
    )
    packed = pack_columns(limit_arrow_batch_size(docs), result.alias("trip"))
    return unpack_columns(
        packed, {name: col("trip")[name] for name in ("ids", "decoded")}
    )
