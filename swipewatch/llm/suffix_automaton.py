"""A word-level suffix automaton that tracks the first document containing each substring."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Accepts every contiguous word sequence in ``passages``, which are (document id, words) pairs.

    Each state represents substrings with the same end positions. Passages are inserted in ascending id order, so the
    id recorded when a state is created is the minimum id of any document containing its substrings.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]):
        self._moves, self._links, self._lengths, self._first_ids = (
            edges,
            links,
            lengths,
            ids,
        ) = ([{}], [-1], [0], [0])
        last = 0
        for doc_id, words in sorted(passages, key=lambda passage: passage[0]):
            # None is a separator that never equals a word, so matches cannot span passages.
            for word in (*words, None):
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                ids.append(doc_id)
                while (
                    state >= 0
                    and (target := edges[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state >= 0:
                    links[last] = (
                        target
                        if lengths[target] == lengths[state] + 1
                        else self._split(state, word, target)
                    )

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Clone ``target`` for its shorter substrings, which have gained an end position, and return the new state."""
        edges = self._moves
        links = self._links
        clone = len(self._moves)
        edges.append(edges[target].copy())
        links.append(links[target])
        self._lengths.append(self._lengths[state] + 1)
        self._first_ids.append(self._first_ids[target])
        links[target] = clone
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = links[state]
        return clone

    def matches(self, words: Sequence[bytes], window_size: int) -> list[list[int]]:
        """Find the sliding windows of ``words`` that occur in an indexed passage.

        Returns runs of consecutive matches as ``[start, number of windows, minimum id of a passage containing them]``.
        """
        edges = self._moves
        links = self._links
        lengths = self._lengths
        ids = self._first_ids
        runs, run, state, match_length = [], None, 0, 0
        for start, word in enumerate(words, 1 - window_size):
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length < window_size:
                run = None
                continue
            # Trim the match to the current window, which may occur in an earlier document than the full match.
            while lengths[links[state]] >= window_size:
                state = links[state]
            match_length = window_size
            if run and run[2] == ids[state]:
                run[1] += 1
            else:
                runs.append(run := [start, 1, ids[state]])
        return runs
