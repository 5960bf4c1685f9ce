"""Segmentation lattices over a subword vocabulary, with Viterbi and n-best search.

The n-best search uses Nagata's forward dynamic programming and backward A* search (COLING 1994).
"""

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import accumulate, count

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    byte_sizes,
    to_list_array,
    concat_ranges,
)

# Scores are fixed-point multiples of this unit, so sums are exact and equivalent paths tie.
SCORE_UNIT = 2.0**-20
_UNREACHABLE_COST = 2**60
_FALLBACK_PENALTY = 10


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, stored as a byte-level trie.

    A unigram model's scores are log probabilities. A BPE model stores only ranks, which are converted to log
    probabilities using Zipf's law.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        pieces = {
            i: processor.id_to_piece(i).replace("▁", " ")
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if processor.unk_id() in self.byte_ids or any(
            " " in piece.lstrip(" ") for piece in pieces.values()
        ):
            raise ValueError(
                "The model needs byte fallback, and no piece may span two words"
            )

        piece_bytes = {i: piece.encode() for i, piece in pieces.items()}
        fallback_bytes = {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [piece_bytes.get(i) or fallback_bytes.get(i, b"") for i in ids],
            pa.large_binary(),
        )
        self.is_character = np.array([len(pieces.get(i, "")) == 1 for i in ids])

        raw_scores = np.array([processor.get_score(i) for i in pieces])
        zipf = 1 / np.arange(1, len(pieces) + 1)
        log_probabilities = (
            np.log(zipf / zipf.sum())
            if (raw_scores == raw_scores.round()).all()
            else raw_scores
        )
        scores = np.full(len(ids), log_probabilities.min() - _FALLBACK_PENALTY)
        scores[list(pieces)] = log_probabilities
        self.scores = np.rint(scores / SCORE_UNIT).astype(np.int64)

        transitions, terminal_states = {}, []
        for surface in piece_bytes.values():
            state = 0
            for byte in surface:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            terminal_states.append(state)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_states] = list(piece_bytes)

    def matches(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and ID of each piece in ``data`` ending by ``limits[start]``, and each fallback byte."""
        piece_matches = []
        start = np.arange(len(data), dtype=np.int32)
        state = np.zeros(len(data), np.int64)
        length = 0
        while len(start) or not piece_matches:
            state = self._steps.get_indexer(256 * state + data[start + length]) + 1
            length += 1
            piece = self._piece_at[state]
            hits = np.flatnonzero(piece >= 0)
            piece_matches.append((start[hits], start[hits] + length, piece[hits]))
            active = np.flatnonzero((state > 0) & (start + length < limits[start]))
            start, state = start[active], state[active]
        covered = np.zeros(len(data), bool)
        for start, end, piece in piece_matches:
            is_single_char = self.is_character[piece]
            covered[
                concat_ranges(start[is_single_char], (end - start)[is_single_char])
            ] = True
        fallback_idx = np.flatnonzero(~covered).astype(np.int32)
        return tuple(
            map(
                np.concatenate,
                zip(
                    (fallback_idx, fallback_idx + 1, self.byte_ids[data[fallback_idx]]),
                    *piece_matches,
                ),
            )
        )


class Lattice:
    """Segmentation lattices for a batch of words. Each word has a node before every byte and one after the last.

    ``best`` holds each word's Viterbi path, ``scores`` its score, and ``regrets`` its margin over the second-best path.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        sizes = byte_sizes(words)
        offsets = sizes_to_offsets(sizes)
        byte_to_word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        data = np.frombuffer(b"".join(as_bytes(words)), np.uint8)
        start, end, piece = vocabulary.matches(data, offsets[1:][byte_to_word])
        word = byte_to_word[start]
        score = vocabulary.scores[piece]
        depth = end - offsets[word]
        source = start + word
        target = end + word
        start_nodes = offsets[:-1] + np.arange(len(words))
        end_nodes = start_nodes + sizes

        forward = np.full(len(data) + len(words), -_UNREACHABLE_COST)
        forward[start_nodes] = 0
        for edges in np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        ):
            np.maximum.at(forward, target[edges], forward[source[edges]] + score[edges])

        slack = forward[target] - forward[source] - score
        best_edge = np.full(len(forward), -1)
        margin = np.full(len(forward), _UNREACHABLE_COST)
        np.maximum.at(best_edge, target[slack == 0], np.flatnonzero(slack == 0))
        slack[best_edge[best_edge >= 0]] = _UNREACHABLE_COST
        np.minimum.at(margin, target, slack)
        on_path = np.zeros(len(forward), bool)
        nodes = end_nodes
        while len(nodes := nodes[best_edge[nodes] >= 0]):
            on_path[nodes] = True
            nodes = source[best_edge[nodes]]
        path = np.flatnonzero(on_path)
        path_offsets = np.append(np.searchsorted(path, start_nodes), len(path))
        self.best = to_list_array(path_offsets, piece[best_edge[path]])
        self.scores = forward[end_nodes]
        self.regrets = np.minimum.reduceat(margin[path], path_offsets[:-1])

        incoming = np.argsort(target, kind="stable")
        self._edges = [
            memoryview(values[incoming]) for values in (source, piece, score)
        ]
        self._edge_bounds = memoryview(
            sizes_to_offsets(np.bincount(target, minlength=len(forward)))
        )
        self._first, self._last, self._forward = map(
            memoryview, (start_nodes, end_nodes, forward)
        )

    def paths(self, words: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (score, piece IDs per word) for every segmentation of a word sequence, best first.

        Paths are extended backward from the end. The A* heuristic is the forward score of a path's first node, which
        is exact, so no expansion is wasted. Ties go to the path closest to completion.
        """
        prefix_scores = list(
            accumulate((self._forward[self._last[word]] for word in words), initial=0)
        )
        tiebreaker = count(0, -1)
        heap = [(-prefix_scores[-1], len(words), -1, next(tiebreaker), 0, None)]
        while heap:
            _, word_idx, node, _, suffix_score, tail = heappop(heap)
            if node < 0 or node == self._first[words[word_idx]]:
                if word_idx == 0:
                    yield suffix_score, _backtrack_pieces(tail, len(words))
                    continue
                word_idx, node = word_idx - 1, self._last[words[word_idx - 1]]
            edges = slice(self._edge_bounds[node], self._edge_bounds[node + 1])
            for source, piece, score in zip(*(values[edges] for values in self._edges)):
                priority = (
                    prefix_scores[word_idx]
                    + self._forward[source]
                    + score
                    + suffix_score
                )
                heappush(
                    heap,
                    (
                        -priority,
                        word_idx,
                        source,
                        next(tiebreaker),
                        suffix_score + score,
                        (word_idx, piece, tail),
                    ),
                )


def _backtrack_pieces(tail: tuple | None, num_words: int) -> list[list[int]]:
    pieces = [[] for _ in range(num_words)]
    while tail:
        word_idx, piece, tail = tail
        pieces[word_idx].append(piece)
    return pieces
