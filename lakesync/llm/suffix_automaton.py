"""Word-level suffix automaton for a shard of reference passages (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

# Sentinel between passages. Words are never empty, so no match can cross a passage boundary.
_SEPARATOR = b""


class SuffixAutomaton:
    """Recognizes every word-level substring of the added passages, using at most two states per word.

    For each state, ``tables`` stores its transitions by word, the length of its longest substring, its suffix
    link, and the id of the first document that contains its substrings.
    """

    def __init__(self, tables: tuple[list, list, list, list] | None = None):
        self.tables = tables or ([{}], [0], [-1], [None])
        self._last = 0

    def add(self, words: Sequence[bytes], doc_id: int) -> None:
        """Add a passage. Passages must be added in ascending ``doc_id`` order."""
        transitions, length, suffix_link, first_doc_id = self.tables
        last = self._last
        for word in (*words, _SEPARATOR):
            state, last = last, len(transitions)
            transitions.append({})
            length.append(length[state] + 1)
            suffix_link.append(0)
            first_doc_id.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_link[state]
            if state < 0:
                continue
            if length[target] == length[state] + 1:
                suffix_link[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            length.append(length[state] + 1)
            suffix_link.append(suffix_link[target])
            first_doc_id.append(first_doc_id[target])
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_link[state]
        self._last = last

    def matching_statistics(self, words: Sequence[bytes], doc_id: int) -> Iterator[int]:
        """Yield the length of the longest substring ending at each word that occurs in a document before ``doc_id``."""
        transitions, length, suffix_link, first_doc_id = self.tables
        state = match_length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_doc_id[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = suffix_link[state]
                match_length = length[state]
            yield match_length

    def matched_spans(
        self, words: Sequence[bytes], doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the maximal spans [start, end) covered by matches of ``min_words`` or more in earlier documents."""
        spans: list[list[int]] = []
        for end, match_length in enumerate(
            self.matching_statistics(words, doc_id), start=1
        ):
            if match_length < min_words:
                continue
            if spans and end - match_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - match_length, end])
        return spans
