"""SentencePiece vocabulary loading and scoring of adjacent token pairs."""

import math
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Detects any non-identity normalization, using repeated spaces, a tab, a ligature and a full-width letter.
_NORMALIZATION_PROBE = " A  b\tﬁＡ "
_PAIR_CACHE_SIZE = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a SentencePiece model, indexed by token ID.

    Attributes:
        pieces: Text of each token, with space markers replaced by spaces. Empty for byte, control and unknown tokens.
        scores: Log probability of each piece, or its merge priority in a byte-pair encoding (BPE) model.
        byte_ids: Token ID of each byte value, used as a fallback for out-of-vocabulary text.
        prefix: Prefix the model prepends to every input, either a space or an empty string.
        is_byte_pair: True for a BPE model, False for a unigram model, which maximizes the total piece score.
    """

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    prefix: str
    is_byte_pair: bool

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a BPE or unigram model, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        Raises ``ValueError`` if the model is lossy, meaning it normalizes text or lacks byte fallback.
        """
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        prefix = (
            model.normalize(_NORMALIZATION_PROBE)
            .replace(_SPACE_MARK, " ")
            .removesuffix(_NORMALIZATION_PROBE)
        )
        if prefix not in ("", " ") or not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                "the model must keep text as it is and have a piece for every byte"
            )
        ids = range(model.vocab_size())
        special_ids = {
            i for i in ids if model.is_control(i) or model.is_unknown(i)
        }.union(byte_ids)
        pieces = [
            "" if i in special_ids else model.id_to_piece(i).replace(_SPACE_MARK, " ")
            for i in ids
        ]
        return cls(
            pieces,
            [model.get_score(i) for i in ids],
            byte_ids,
            prefix,
            not _is_unigram_model(model),
        )


def make_edge_scorer(vocabulary: Vocabulary) -> Callable[[int], float]:
    """Return a function that scores an edge in the tokenization lattice.

    Edges are encoded as ``previous_id * len(pieces) + piece_id``, with ``previous_id = -1`` at the start of a text.
    """
    if not vocabulary.is_byte_pair:
        return lambda pair_id: vocabulary.scores[pair_id % len(vocabulary.pieces)]
    checker = _BpePairChecker(vocabulary)
    invalid_score = -math.inf
    return lru_cache(maxsize=_PAIR_CACHE_SIZE)(
        lambda pair_id: 0.0 if checker.stay_apart(pair_id) else invalid_score
    )


def _is_unigram_model(model: SentencePieceProcessor) -> bool:
    """Probe for n-best encoding, which only unigram models support, as the library does not expose the model type."""
    try:
        return bool(model.nbest_encode(_NORMALIZATION_PROBE, nbest_size=2))
    except RuntimeError:
        return False


class _BpePairChecker:
    """Checks whether two pieces can be adjacent in a BPE encoding.

    A sequence of pieces is the encoding of its text if and only if every adjacent pair is valid: the first merge
    across a boundary would also occur with those two pieces in isolation (Berglund and van der Merwe, 2023).
    """

    def __init__(self, vocabulary: Vocabulary):
        self._pieces = vocabulary.pieces
        self._scores = dict(zip(vocabulary.pieces, vocabulary.scores))
        self._history = lru_cache(maxsize=None)(self._merge_history)

    def _merge_history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) per step, or ``[]`` if the piece is unreachable."""
        symbols, steps = list(self._pieces[piece_id]), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                return []
            steps.append((best_score, symbols[0], symbols[-1]))
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (-math.inf, symbols[0], symbols[0])]

    def stay_apart(self, pair_id: int) -> bool:
        """Return whether BPE keeps the two pieces separate. See ``make_edge_scorer`` for the pair encoding."""
        left, right = divmod(pair_id, len(self._pieces))
        if left < 0 or not self._history(right):
            return bool(self._history(right))
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_score, _, tail), (right_score, head, _) = next(left_steps), next(
            right_steps
        )
        # Ties are broken in favor of the leftmost merge.
        while not left_score < self._scores.get(tail + head, -math.inf) >= right_score:
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, tail = next(left_steps)
            else:
                right_score, head, _ = next(right_steps)
        return False
