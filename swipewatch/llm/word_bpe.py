"""Vectorized byte-pair encoding of words, using speculative tokenization followed by verification.

A token sequence is a word's encoding if and only if every adjacent pair is *compatible*: encoding just the pair's bytes
yields the same two tokens. A cheap greedy longest-match tokenization can therefore be verified without merging, and
only the words that fail verification fall back to pairwise merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from swipewatch.llm.arrays import (
    mark_group_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Words are processed in lockstep, one iteration per symbol, so a few long words would stall the whole batch.
_LONG_WORD_LENGTH = 96


class BpeMerges:
    """Merge rules for a vocabulary of ``size`` ids, given as ``(left, right, merged)`` ids in rank order.

    Words are sequences of single-byte ids. A word's last byte has a separate end-of-word id, which never merges with
    a following token.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        self._size, self._never = size, len(merges)
        self._left, self._right, self._merged = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(self._left * size + self._right)
        self._born = np.full(size, -1)
        self._born[self._merged] = ranks = np.arange(len(merges))
        outputs_are_unique = (self._born[self._merged] == ranks).all()
        if (
            not outputs_are_unique
            or (
                np.maximum(self._born[self._left], self._born[self._right]) >= ranks
            ).any()
        ):
            raise ValueError("Each merge must make a new token out of earlier ones.")

        token_symbols = [(token,) for token in range(size)]
        for left, right, merged in merges:
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        self._lengths = np.fromiter(map(len, token_symbols), np.int64)
        # A token is unreachable in any encoding if merging its own bytes does not produce it.
        reencoded = self._merge(np.concatenate(token_symbols), self._lengths)[
            lengths_to_offsets(self._lengths)[:-1]
        ]
        edges, node_to_token = {}, {}
        for token in np.flatnonzero(reencoded == np.arange(size)).tolist():
            node = 0
            for symbol in token_symbols[token]:
                node = edges.setdefault(node * size + symbol, len(edges) + 1)
            node_to_token[node] = token
        self._trie_edges = pd.Index(list(edges))
        self._trie_tokens = np.full(len(edges) + 1, -1)
        self._trie_tokens[list(node_to_token)] = list(node_to_token.values())

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token that starts at each symbol position, or -1 for positions inside a token."""
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        word_ids = offsets_to_segment_ids(offsets)
        is_short = lengths <= _LONG_WORD_LENGTH
        tokens = self.propose(symbols, starts[is_short], offsets[1:][is_short])
        positions = np.flatnonzero(tokens >= 0)
        non_initial = np.flatnonzero(~mark_group_starts(word_ids[positions]))
        incompatible = non_initial[
            ~self.compatible(
                tokens[positions[non_initial - 1]], tokens[positions[non_initial]]
            )
        ]
        failed_words = np.flatnonzero(np.bincount(word_ids[positions[incompatible]]))
        fallback_positions = concat_ranges(starts[failed_words], lengths[failed_words])
        tokens[fallback_positions] = self._merge(
            symbols[fallback_positions], lengths[failed_words]
        )
        if not is_short.all():
            ranks = dict(zip(self._pairs.tolist(), range(self._never)))
            for start, end in zip(starts[~is_short], offsets[1:][~is_short]):
                tokens[start:end] = self._merge_long(symbols[start:end].tolist(), ranks)
        return tokens

    def propose(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Tokenize by greedy longest match, with the same output format as ``encode``."""
        tokens = np.full(len(symbols), -1)
        while len(starts):
            longest_match = symbols[starts]
            active_words = np.arange(len(starts))
            nodes = 0
            positions = starts
            while len(active_words):
                nodes = (
                    self._trie_edges.get_indexer(
                        nodes * self._size + symbols[positions]
                    )
                    + 1
                )
                node_tokens = self._trie_tokens[nodes]
                matched = np.flatnonzero(node_tokens >= 0)
                longest_match[active_words[matched]] = node_tokens[matched]
                remaining = np.flatnonzero(
                    (nodes > 0) & (positions + 1 < ends[active_words])
                )
                active_words = active_words[remaining]
                nodes = nodes[remaining]
                positions = positions[remaining] + 1
            tokens[starts] = longest_match
            starts = starts + self._lengths[longest_match]
            starts, ends = starts[starts < ends], ends[starts < ends]
        return tokens

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of tokens is compatible.

        Undoes their merges in reverse rank order. A pair is incompatible if, at any step, the subtokens at its boundary
        have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        pair_codes, unique_pairs = pd.factorize(left * self._size + right)
        left, right = np.divmod(unique_pairs, self._size)
        is_compatible = np.ones(len(unique_pairs), bool)
        pending = np.arange(len(unique_pairs))
        min_rank = self._never
        while len(pending):
            is_compatible[pending] = self._rank(left, right) >= min_rank
            remaining = is_compatible[pending] & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pending = pending[remaining]
            left = left[remaining]
            right = right[remaining]
            undo_left = self._born[left] > self._born[right]
            undo_rank = np.where(undo_left, self._born[left], self._born[right])
            left = np.where(undo_left, self._right[undo_rank], left)
            right = np.where(undo_left, right, self._left[undo_rank])
            min_rank = undo_rank + ~undo_left
        return is_compatible[pair_codes]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, self._never, ranks)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run exact BPE on words of the given ``lengths``. Each step merges every word's leftmost lowest-rank pair."""
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        prev_pos = positions - 1
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[np.cumsum(lengths) - 1] = True
        # Pack each pair's rank and position into one integer, so the minimum is the next pair to merge.
        pair_keys = (
            np.where(
                is_word_end, self._never, self._rank(symbols, np.roll(symbols, -1))
            )
            << 32
            | positions
        )
        while len(positions):
            min_keys = np.minimum.reduceat(
                pair_keys.take(positions), lengths_to_offsets(lengths)[:-1]
            )
            can_merge = min_keys >> 32 < self._never
            merged = self._merged[min_keys[can_merge] >> 32]
            pos = min_keys[can_merge] & 0xFFFFFFFF
            tokens[pos + self._lengths[tokens[pos]]] = -1
            tokens[pos], pair_keys[pos], next_pos = (
                merged,
                self._never << 32 | pos,
                pos + self._lengths[merged],
            )
            has_next = ~is_word_end[next_pos - 1]
            pos_with_prev = pos[~is_word_end[pos - 1]]
            prev_pos[next_pos[has_next]] = pos[has_next]
            left = np.append(pos[has_next], prev_pos[pos_with_prev])
            right = np.append(next_pos[has_next], pos_with_prev)
            pair_keys[left] = self._rank(tokens[left], tokens[right]) << 32 | left
            positions = positions.compress(
                can_merge.repeat(lengths) & (tokens.take(positions) >= 0)
            )
            lengths = lengths[can_merge] - 1
        return tokens

    def _merge_long(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        """Run exact BPE on a single word using a heap."""
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == len(tokens):
                return self._never
            return ranks.get(
                tokens[pos] * self._size + tokens[next_pos[pos]], self._never
            )

        heap = sorted((get_pair_rank(pos), pos) for pos in range(len(tokens)))
        while heap[0][0] < self._never:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
        return tokens
