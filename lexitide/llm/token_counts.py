"""Count tokens under a unigram model by running the Viterbi algorithm over a trie of pre-tokens.

The best segmentation of a prefix doesn't depend on what follows it. Each task therefore builds a
trie of its uncached pre-tokens, computes one forward score per node, and caches the token count
at each pre-token's terminal node for later occurrences.
"""

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lexitide.llm.arrays import (
    WordCache,
    Words,
    code_points,
    list_offsets,
    run_start_mask,
)
from lexitide.llm.documents import Kernel, map_texts

WORD_START = "▁"
# Subtracted from the lowest piece score to score an unknown character, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = np.array([0x80, 0x800, 0x10000])
_SLICE_BYTES = 2 << 20


class UnigramModel(NamedTuple):
    """A vocabulary of scored pieces, stored as an automaton with one state per piece prefix.

    ``edges`` holds the sorted transition keys ``state << 21 | code point`` and ``targets`` their next states.
    State 0 is the empty prefix. ``scores`` is negative infinity for a state that is not a complete piece.
    """

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    unknown_score: float
    byte_fallback: bool

    @classmethod
    def of(
        cls, piece_scores: dict[str, float], byte_fallback: bool = True
    ) -> "UnigramModel":
        """Build a model from piece scores.

        An unknown character counts as one token per UTF-8 byte with ``byte_fallback``, otherwise as one token.
        """
        prefixes = sorted(
            {piece[:end] for piece in piece_scores for end in range(len(piece) + 1)}
        )
        state_ids = {prefix: state for state, prefix in enumerate(prefixes)}
        edges = [np.iinfo(np.int64).max] + [
            state_ids[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
            for prefix in prefixes[1:]
        ]
        targets = np.argsort(edges)
        scores = np.array([piece_scores.get(prefix, -np.inf) for prefix in prefixes])
        return cls(
            np.array(edges)[targets],
            targets,
            scores,
            min(piece_scores.values()) - UNKNOWN_PENALTY,
            byte_fallback,
        )

    @classmethod
    def read(cls, path: str | Path, ranked: bool = False) -> "UnigramModel":
        """Load pieces and scores from a SentencePiece model file.

        The scores of a BPE model are only ranks. With ``ranked`` they are converted to log-probabilities
        using Zipf's law, so that the token counts approximate those of the BPE tokenizer.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        piece_ids = range(processor.vocab_size())
        normal_ids = [
            i
            for i in piece_ids
            if not (
                processor.is_control(i)
                or processor.is_unknown(i)
                or processor.is_byte(i)
            )
        ]
        normal_ids.sort(key=processor.get_score, reverse=True)
        weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores = (
            np.log(weights / weights.sum()).tolist()
            if ranked
            else map(processor.get_score, normal_ids)
        )
        return cls.of(
            dict(zip(map(processor.id_to_piece, normal_ids), scores)),
            any(map(processor.is_byte, piece_ids)),
        )

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the pieces in each string's best segmentation, breaking ties by the longer last piece.

        The trie is built one level at a time. In sorted order, strings with a common prefix are
        adjacent, so a new node begins wherever the parent or the next character changes.
        """
        order = pc.sort_indices(pre_tokens).to_numpy()
        codepoints, offsets = code_points(pre_tokens.take(order))
        counts = np.zeros(len(order), np.int64)
        active_ids = np.flatnonzero(np.diff(offsets))
        positions = offsets[active_ids]
        nodes = np.zeros(len(active_ids), np.int64)
        level = _Level(
            np.zeros((1, 1), np.int64), np.zeros((1, 1)), np.zeros((1, 1), np.int64)
        )
        while len(active_ids):
            is_new_node = run_start_mask(
                nodes << _CODE_POINT_BITS | codepoints[positions]
            )
            level = self._descend(
                level, nodes[is_new_node], codepoints[positions[is_new_node]]
            )
            nodes = is_new_node.cumsum() - 1
            positions = positions + 1
            has_next = positions < offsets[active_ids + 1]
            if not has_next.all():
                counts[order[active_ids[~has_next]]] = level.counts[
                    nodes[~has_next], -1
                ]
                active_ids = active_ids[has_next]
                nodes = nodes[has_next]
                positions = positions[has_next]
        return counts

    def _descend(
        self, level: "_Level", parents: np.ndarray, codepoints: np.ndarray
    ) -> "_Level":
        keys = level.states[parents] << _CODE_POINT_BITS | codepoints[:, None]
        states = np.full(keys.shape, -1)
        is_active = keys >= 0
        edge_indices = self.edges.searchsorted(keys[is_active])
        states[is_active] = np.where(
            self.edges[edge_indices] == keys[is_active], self.targets[edge_indices], -1
        )
        last_piece_scores = self.scores[np.maximum(states, 0)]
        is_unknown = last_piece_scores[:, -1] == -np.inf
        last_piece_scores[is_unknown, -1] = self.unknown_score

        scores = level.scores[parents]
        counts = level.counts[parents]
        candidate_scores = scores + last_piece_scores
        rows = np.arange(len(parents))
        best_cols = candidate_scores.argmax(axis=1)
        best_counts = counts[rows, best_cols] + 1
        if self.byte_fallback:
            best_counts += (
                is_unknown & (best_cols == keys.shape[1] - 1)
            ) * _UTF8_LENGTH_BOUNDARIES.searchsorted(codepoints, "right")

        states = np.concatenate([states, np.zeros_like(states[:, :1])], axis=1)
        first_active_col = (states >= 0).any(axis=0).argmax()
        return _Level(
            states[:, first_active_col:],
            np.concatenate(
                [scores[:, first_active_col:], candidate_scores[rows, best_cols, None]],
                axis=1,
            ),
            np.concatenate(
                [counts[:, first_active_col:], best_counts[:, None]], axis=1
            ),
        )


class _Level(NamedTuple):
    """One trie level, with a row per node. Columns are the node's nearest ancestors, then the node itself.

    ``scores`` and ``counts`` describe the best segmentation up to that ancestor. ``states`` holds the
    automaton state of the partial piece starting there, or -1 if no piece has that prefix.
    """

    states: np.ndarray
    scores: np.ndarray
    counts: np.ndarray


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``(doc_id, n_pre_tokens, n_tokens)`` for every row, in one pass without a shuffle.

    Text is split on every space, and each part is prefixed with :data:`WORD_START` to form a pre-token.
    Null or empty text has no pre-tokens. Rows are processed independently, so null and duplicate ids
    pass through. Other columns are ignored, and empty input gives an empty result.
    """

    def make_kernel() -> Kernel:
        count_cache = WordCache(
            lambda parts: pa.array(
                model.count(pc.binary_join_element_wise(WORD_START, parts, ""))
            )
        )

        def count_batch(texts: pa.Array) -> list[np.ndarray]:
            parts = pc.split_pattern(texts, " ")
            words = Words.of(parts.flatten(), list_offsets(parts))
            is_nonempty = pc.binary_length(texts).to_numpy() > 0
            return [
                np.diff(words.offsets) * is_nonempty,
                words.total(count_cache(words.distinct).to_numpy()) * is_nonempty,
            ]

        return count_batch

    return map_texts(
        docs, make_kernel, "n_pre_tokens long, n_tokens long", slice_bytes=_SLICE_BYTES
    )
