"""Count tokens under a unigram model by running the Viterbi algorithm over a prefix trie.

Each batch's distinct pre-tokens are inserted into a trie. The best segmentation of a prefix does
not depend on what follows it, so its forward score is computed once, at its node. A pre-token's
terminal node then holds its token count.
"""

import math
from collections.abc import Mapping
from itertools import count, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, replace, when

from feeline.llm.arrays import (
    SPACE,
    PairHashTable,
    DictionaryEncodedPieces,
    flatten_code_points,
    utf8_lengths,
)
from feeline.llm.columns import let, text_of
from feeline.llm.runtime import with_arrow_columns

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
_WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_PENALTY = 10

_BLOCK_NODES = 1 << 16


class UnigramModel:
    """A unigram vocabulary of pieces and their log probabilities.

    The space marker ▁ may appear only at the start of a piece. An out-of-vocabulary character
    counts as one token per UTF-8 byte with ``byte_fallback``, and as a single token otherwise.
    """

    def __init__(
        self, log_probabilities: Mapping[str, float], byte_fallback: bool = True
    ):
        self.log_probabilities = dict(log_probabilities)
        self.byte_fallback = byte_fallback
        # Build a second trie of reversed pieces to find all pieces ending at a prefix trie node.
        transitions, terminal_scores = {}, {}
        for piece, score in log_probabilities.items():
            if _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER):
                raise ValueError(f"the piece {piece!r} spans two words")
            state = 0
            for character in reversed(piece.replace(_WORD_BOUNDARY_MARKER, " ")):
                state = transitions.setdefault(
                    (state, ord(character)), len(transitions) + 1
                )
            terminal_scores[state] = score
        self._steps = PairHashTable(transitions, missing=-1)
        # float32 scores sum exactly in float64, so rounding does not affect ties.
        self._scores = np.full(len(transitions) + 1, np.nan, np.float32)
        self._scores[list(terminal_scores)] = list(terminal_scores.values())
        self._unknown = np.float32(
            min(terminal_scores.values(), default=0) - _UNKNOWN_PENALTY
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load a SentencePiece model. Its Unicode normalization, if any, is not applied.

        BPE models store integer ranks instead of probabilities, so their pieces are assigned
        Zipf probabilities in id order.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = [model.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            ranks = range(1, len(ids) + 1)
            total = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * total) for rank in ranks]
        byte_fallback = any(map(model.is_byte, range(len(model))))
        return cls(dict(zip(model.id_to_piece(ids), scores)), byte_fallback)

    def measure(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the pre-token count, token count and log probability of each text."""
        words = DictionaryEncodedPieces.at_spaces(texts)
        trie = PrefixTrie(words.distinct)
        totals = words.totals(self._forward(trie)[trie.terminals])
        return [
            np.diff(words.offsets),
            -totals.imag.astype(np.int64),
            totals.real.copy(),
        ]

    def _forward(self, trie: "PrefixTrie") -> np.ndarray:
        """Return each node's Viterbi score as a complex number: log probability - tokens * i.

        NumPy compares complex numbers by real part first, so ties in probability are broken by
        the fewest tokens.
        """
        best_scores = np.zeros(len(trie.depths), complex)
        for block_start in range(1, len(best_scores), _BLOCK_NODES):
            nodes = np.arange(
                block_start, min(block_start + _BLOCK_NODES, len(best_scores))
            )
            sources, weights, offsets = self._last_pieces(trie, nodes)
            level_offsets = np.flatnonzero(
                np.diff(trie.depths[nodes], prepend=0, append=0)
            )
            for low, high in pairwise(level_offsets.tolist()):
                edges = slice(offsets[low], offsets[high])
                best_scores[block_start + low : block_start + high] = (
                    np.maximum.reduceat(
                        best_scores.take(sources[edges]) + weights[edges],
                        offsets[low:high] - offsets[low],
                    )
                )
        return best_scores

    def _last_pieces(
        self, trie: "PrefixTrie", nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the sources, weights and per-node offsets of the lattice edges into ``nodes``."""
        last_chars = trie.characters(nodes, 0)
        escaped_chars = np.where(
            last_chars == SPACE, ord(_WORD_BOUNDARY_MARKER), last_chars
        )
        n_unknown = utf8_lengths(escaped_chars) if self.byte_fallback else 1
        unknown_weights = np.broadcast_to(
            float(self._unknown) - 1j * n_unknown, nodes.shape
        )
        edges = [(nodes, trie.ancestors(nodes, 1), unknown_weights)]
        active = nodes
        states = np.zeros(len(nodes), np.int32)
        for length in count(1):
            states = self._steps.get(states, trie.characters(active, length - 1))
            active = active[states >= 0]
            states = states[states >= 0]
            if not len(active):
                break
            scores = self._scores[states]
            is_piece = ~np.isnan(scores)
            edges.append(
                (
                    active[is_piece],
                    trie.ancestors(active[is_piece], length),
                    scores[is_piece] - 1j,
                )
            )
            can_extend = trie.depths[active] > length
            active = active[can_extend]
            states = states[can_extend]
        targets, sources, weights = map(np.concatenate, zip(*edges))
        order = np.argsort(targets, kind="stable")
        offsets = np.append(0, np.cumsum(np.bincount(targets - nodes[0])))
        return sources[order], weights[order], offsets


class PrefixTrie:
    """A trie of non-empty words with one node per distinct prefix, numbered by depth (root is 0).

    In sorted order, each word adds nodes only after its common prefix with the previous word.
    ``terminals`` holds each word's terminal node, in input order.
    """

    def __init__(self, words: pa.Array):
        order = pc.sort_indices(words).to_numpy()
        self._points, offsets = flatten_code_points(words.take(order))
        positions = np.arange(len(self._points))
        lengths = np.diff(offsets)
        starts = np.repeat(offsets[:-1], lengths)
        prev_word_pos = positions - np.repeat(np.append(0, lengths)[:-1], lengths)
        is_mismatch = (prev_word_pos >= starts) | (
            self._points != self._points[prev_word_pos]
        )
        is_new = np.maximum.accumulate(np.where(is_mismatch, positions, -1)) >= starts

        depths = positions - starts + 1
        depth_dtype = np.min_scalar_type(lengths.max(initial=0))
        by_depth = np.argsort(depths.astype(depth_dtype), kind="stable")
        self._node_at = np.empty_like(positions)
        self._node_at[by_depth] = np.cumsum(is_new[by_depth])
        node_pos = by_depth[is_new[by_depth]]
        self._position_of = np.append(0, node_pos)
        self.depths = np.append(0, depths[node_pos])
        self.terminals = np.empty(len(words), np.int64)
        self.terminals[order] = self._node_at[offsets[1:] - 1]

    def characters(self, nodes: np.ndarray, offset: int) -> np.ndarray:
        """Return the code point ``offset`` positions before the last one in each node's prefix."""
        return self._points[self._position_of[nodes] - offset]

    def ancestors(self, nodes: np.ndarray, levels: int) -> np.ndarray:
        return self._node_at[self._position_of[nodes] - levels] * (
            self.depths[nodes] > levels
        )


def count_tokens(
    docs: DataFrame, model: UnigramModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and ``log_probability`` for the most likely segmentation.

    As in SentencePiece, a space is prepended to the text, and a pre-token is a word with its
    leading spaces. Ties are broken by the fewest tokens. All three columns are 0 for null or empty
    text. All rows are preserved and counted in full, without a shuffle. Existing columns with
    these names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prefixed_text = let(
        replace(text_of(text_col), lit(_WORD_BOUNDARY_MARKER), lit(" ")),
        lambda text: when(text == "", text).otherwise(concat(lit(" "), text)),
    )
    schema = "n_pretokens long, n_tokens long, log_probability double"
    return with_arrow_columns(
        docs, lambda texts: broadcast_model.value.measure(texts), schema, prefixed_text
    )
