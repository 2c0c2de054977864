"""A suffix automaton that finds the vocabulary words ending at each position of a text."""

from collections.abc import Iterator, Mapping


class SuffixAutomaton:
    """The minimal automaton recognizing all substrings of ``words`` (Blumer et al., 1985).

    ``words`` is keyed by word id. Every byte of an input text must occur in at least one word.
    """

    def __init__(self, words: Mapping[int, bytes]):
        self._link, self._length = [-1], [0]
        edges: list[dict[int, int]] = [{}]
        word_id_by_state = {}
        for word_id, word in words.items():
            state = 0
            for byte in word:
                state = self._extend(edges, state, byte)
            word_id_by_state[state] = word_id

        # A word is the longest string of its state, so words that are its proper suffixes are found via suffix links.
        self._endings: list[tuple[int, ...]] = [()] * len(edges)
        for state in sorted(range(1, len(edges)), key=self._length.__getitem__):
            suffix_ids = self._endings[self._link[state]]
            self._endings[state] = (
                (word_id_by_state[state], *suffix_ids)
                if state in word_id_by_state
                else suffix_ids
            )
        self._steps = {
            state << 8 | byte: target
            for state, outgoing in enumerate(edges)
            for byte, target in outgoing.items()
        }

    def endings(
        self, text: bytes, prefix_states: list[tuple[int, int]]
    ) -> Iterator[tuple[int, ...]]:
        """For each non-empty prefix of ``text``, yield the ids of the words that are its suffixes, longest first.

        Appends one (state, match length) pair per prefix to ``prefix_states``, skipping prefixes already recorded there.
        """
        get_transition = self._steps.get
        link = self._link
        length = self._length
        endings = self._endings
        state, match_length = prefix_states[-1] if prefix_states else (0, 0)
        for byte in text[len(prefix_states) :]:
            while (next_state := get_transition(state << 8 | byte)) is None:
                state = link[state]
                match_length = length[state]
            state = next_state
            match_length += 1
            prefix_states.append((state, match_length))
            yield endings[state if match_length == length[state] else link[state]]

    def _extend(self, edges: list[dict[int, int]], last: int, byte: int) -> int:
        """Get or create the state whose longest string is that of ``last`` followed by ``byte``."""
        if byte in edges[last]:
            return self._split(edges, last, byte)
        new_state = self._add(edges, {}, self._length[last] + 1, 0)
        while last >= 0 and byte not in edges[last]:
            edges[last][byte] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._split(edges, last, byte)
        return new_state

    def _split(self, edges: list[dict[int, int]], source: int, byte: int) -> int:
        """Return the target state of an edge, cloning it first if it also represents longer strings."""
        target = edges[source][byte]
        if self._length[target] == self._length[source] + 1:
            return target
        clone = self._add(
            edges, dict(edges[target]), self._length[source] + 1, self._link[target]
        )
        self._link[target] = clone
        while source >= 0 and edges[source].get(byte) == target:
            edges[source][byte] = clone
            source = self._link[source]
        return clone

    def _add(
        self,
        edges: list[dict[int, int]],
        outgoing: dict[int, int],
        length: int,
        link: int,
    ) -> int:
        edges.append(outgoing)
        self._length.append(length)
        self._link.append(link)
        return len(edges) - 1
