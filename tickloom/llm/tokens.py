"""SentencePiece encoding and decoding, with the encoder based on suffix-array matching.

A batch of texts is split into segments at boundaries that no piece can span, and the distinct segments are
concatenated and indexed. Binary search finds each piece's occurrences, which form the edges of a lattice. Edges are
sorted by their offset within the segment and relaxed in that order (Viterbi), for all segments at once.

In a unigram model, an edge's weight is its piece's score. BPE scores only define the merge order, so their sum is
meaningless. For BPE, an edge has zero cost if merging would leave its piece adjacent to the previous one, and is
disallowed otherwise. In both cases the best path is exactly the encoding that the model defines.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import map_chunks, with_struct_fields
from tickloom.llm.suffix_array import find_occurrences
from tickloom.llm.vocabulary import Vocabulary, make_edge_scorer

# Minimum number of segments for which vectorized edge relaxation is faster than a scalar loop.
_MIN_VECTORIZED_WIDTH = 64
_NO_PIECE = -1


def encode_texts(
    df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` without a shuffle.

    The ids match the SentencePiece library, with one exception: the library treats U+2581 as a space, whereas this
    encoder uses byte fallback for it so that every text round-trips. Tied merges are applied leftmost first.

    Null text produces null ids and empty text an empty array; ``n_tokens`` is 0 for both. Long texts are not truncated,
    duplicate rows get the same result, empty input produces empty output, and existing columns with the output names
    are replaced.
    """
    ids = map_chunks(
        lambda: Encoder(vocabulary).encode, "array<int>", F.col(text).cast("binary")
    )
    return _add_token_count(with_struct_fields(df, F.struct(ids.alias("token_ids"))))


def encode_and_verify(
    df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Encode like ``encode_texts`` and add ``round_trips``: whether decoding restores the text (true for null).

    Encoding and decoding run in one Python worker, which uses half the memory of chaining the two operators.
    """

    def make_batch_encoder() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def encode(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            round_trips = pc.equal(
                decoder.decode(ids).cast(texts.type), texts
            ).fill_null(True)
            return pa.StructArray.from_arrays(
                [ids, round_trips], ["token_ids", "round_trips"]
            )

        return encode

    result = map_chunks(
        make_batch_encoder,
        "token_ids array<int>, round_trips boolean",
        F.col(text).cast("binary"),
    )
    return _add_token_count(with_struct_fields(df, result))


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``, which is null for a null id array and empty for an empty one.

    Control ids produce no text. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    decoded = map_chunks(lambda: Decoder(vocabulary).decode, "string", F.col(token_ids))
    return with_struct_fields(df, F.struct(decoded.alias("decoded_text")))


class _Lattice(NamedTuple):
    """Viterbi state per position: a segment-start flag, and the last piece and score of the best path ending there."""

    opens: np.ndarray
    last_piece: np.ndarray
    best: np.ndarray


class Encoder:
    """Per-task batch encoder from texts to token ids. ``section_bytes`` bounds memory without affecting the output."""

    def __init__(self, vocabulary: Vocabulary, section_bytes: int = 1 << 19):
        piece_bytes = [piece.encode() for piece in vocabulary.pieces]
        self._section_bytes = section_bytes
        self._prefix = vocabulary.prefix.encode()
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._lengths = np.array(list(map(len, piece_bytes)), np.int32)
        self._spellings = (
            np.array(piece_bytes).view(np.uint8).reshape(len(piece_bytes), -1)
        )
        self._gain = make_edge_scorer(vocabulary)
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[_pack_byte_pairs(self._spellings.T)] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text."""
        prefixed_texts = [
            self._prefix + text if text else b"" for text in texts.to_pylist()
        ]
        text_bounds = np.cumsum([0, *map(len, prefixed_texts)])
        batch_bytes = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        is_boundary = np.zeros(len(batch_bytes) + 1, bool)
        is_boundary[1:-1] = self._never_joined[_pack_byte_pairs(batch_bytes)]
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(batch_bytes)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        encoded_segments = self._encode_stretches(segments.dictionary).take(
            segments.indices
        )
        offsets = encoded_segments.offsets.take(np.searchsorted(bounds, text_bounds))
        return pa.ListArray.from_arrays(
            offsets, encoded_segments.values, mask=texts.is_null()
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        _, offsets, data = segments.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(segments) + 1)
        text = np.frombuffer(data, np.uint8, bounds[-1])
        last_piece = self._last_pieces(text, bounds)
        ends = np.fromiter(self._ends_backwards(last_piece), np.int64)[::-1]
        ids = np.where(
            last_piece[ends] == _NO_PIECE,
            self._byte_ids[text[ends - 1]],
            last_piece[ends],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, bounds, side="right").astype(np.int32), ids
        )

    def _last_pieces(self, text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return, for each position, the last piece on the best path from the start of its segment.

        The text is indexed one section at a time and paths carry over between sections, which bounds the number of
        edges in memory even for very long segments.
        """
        lattice = _Lattice(
            *(
                np.full(len(text) + 1, value)
                for value in (False, np.int32(_NO_PIECE), -np.inf)
            )
        )
        lattice.opens[bounds] = True
        for start in range(0, len(text), self._section_bytes):
            section = text[start : start + self._section_bytes + self._lengths.max()]
            *rounds, tail_edges = self._edges_by_position(
                section, np.unique((bounds - start).clip(0, len(section)))
            )
            lattice_view = _Lattice(*(column[start:] for column in lattice))
            for edges in rounds:
                self._relax_abreast(*edges, lattice_view)
            self._relax_in_turn(*tail_edges, lattice_view)
        return lattice.last_piece

    def _edges_by_position(
        self, section: np.ndarray, bounds: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the edges as ``(starts, pieces)`` arrays, grouped and ordered by start offset within their segment.

        The last entry contains all edges at offsets that too few segments reach to be worth vectorizing.
        """
        starts, pieces = find_occurrences(section, self._spellings, self._lengths)
        sizes = np.diff(bounds)
        segment_ends = np.repeat(bounds[1:].astype(np.int32), sizes)
        in_bounds = (starts < self._section_bytes) & (
            starts + self._lengths[pieces] <= segment_ends[starts]
        )
        starts = starts[in_bounds]
        pieces = pieces[in_bounds]
        offsets = np.arange(len(section)) - np.repeat(bounds[:-1], sizes)
        last_round = np.count_nonzero(np.bincount(offsets) >= _MIN_VECTORIZED_WIDTH)
        rounds = np.minimum(offsets, last_round).astype(np.min_scalar_type(last_round))[
            starts
        ]
        order = np.argsort(rounds, kind="stable")
        split_indices = np.cumsum(np.bincount(rounds, minlength=last_round + 1))[:-1]
        return list(
            zip(
                np.split(starts[order], split_indices),
                np.split(pieces[order], split_indices),
            )
        )

    def _relax_abreast(
        self, starts: np.ndarray, pieces: np.ndarray, lattice: _Lattice
    ) -> None:
        is_start, last_piece, best_score = lattice
        prev_pieces = np.where(is_start[starts], _NO_PIECE, last_piece[starts])
        ends = starts + self._lengths[pieces]
        pairs = pa.array(
            prev_pieces.astype(np.int64) * len(self._lengths) + pieces
        ).dictionary_encode()
        weights = np.fromiter(
            map(self._gain, pairs.dictionary.to_numpy().tolist()), float
        )[pairs.indices.to_numpy()]
        scores = np.where(prev_pieces == _NO_PIECE, 0, best_score[starts]) + weights
        improved = np.flatnonzero(scores > best_score[ends])
        best_score[ends[improved]], last_piece[ends[improved]] = (
            scores[improved],
            pieces[improved],
        )

    def _relax_in_turn(
        self, starts: np.ndarray, pieces: np.ndarray, lattice: _Lattice
    ) -> None:
        """Relax edges sequentially, which is much faster than vectorized steps over only a few edges each."""
        is_start, last_piece, best_score = map(memoryview, lattice)
        order = np.argsort(starts)
        score_edge = self._gain
        vocab_size = len(self._lengths)
        edges = (
            memoryview(column[order])
            for column in (starts, starts + self._lengths[pieces], pieces)
        )
        for start, end, piece in zip(*edges):
            prev_piece = _NO_PIECE if is_start[start] else last_piece[start]
            score = (0 if prev_piece == _NO_PIECE else best_score[start]) + score_edge(
                prev_piece * vocab_size + piece
            )
            if score > best_score[end]:
                best_score[end], last_piece[end] = score, piece

    def _ends_backwards(self, last_piece: np.ndarray) -> Iterator[int]:
        """Backtrack through all segments and yield token end positions, stepping one byte where no piece ends."""
        steps = np.where(last_piece == _NO_PIECE, 1, self._lengths[last_piece]).data
        end = len(steps) - 1
        while end:
            yield end
            end -= steps[end]


class Decoder:
    """Per-task batch decoder from token ids to texts."""

    def __init__(self, vocabulary: Vocabulary):
        piece_bytes = [piece.encode() for piece in [*vocabulary.pieces, "�"]]
        for byte, token_id in enumerate(vocabulary.byte_ids):
            piece_bytes[token_id] = bytes([byte])
        self._spellings = pa.array(piece_bytes)
        self._prefix = vocabulary.prefix

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to text."""
        unknown_id = len(self._spellings) - 1
        ids = sequences.flatten().fill_null(unknown_id).to_numpy()
        piece_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = np.cumsum(
            [0, *sequences.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes), b""
        ).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self._prefix) for text in joined
        ]
        return pa.array(
            texts, pa.string(), mask=sequences.is_null().to_numpy(zero_copy_only=False)
        )


def _add_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    )


def _pack_byte_pairs(values: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a uint16."""
    return values[:-1].astype(np.uint16) << 8 | values[1:]
