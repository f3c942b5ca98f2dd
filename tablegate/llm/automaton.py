"""A word-level generalised suffix automaton (Blumer et al. 1987) for matching test set items."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Accepts every substring of every item and maps each window to its source items.

    A window is ``window`` consecutive tokens of an item, or all tokens of a shorter item.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int) -> None:
        self._window = window
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for tokens in items:
            state = 0
            for token in tokens:
                state = self._extend(state, token)
        self.items_of = self._window_states(items)
        self._next_window = self._nearest_window_states()

    def windows(self, tokens: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Scan the tokens and yield each occurrence of a window.

        Each tuple contains the window's start and end, its key in ``items_of``, and the length of
        the longest match with any item that ends at the same position.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(token, 0)
            match_length = match_length + 1 if state else 0
            window_state = self._next_window[state]
            while window_state:
                size = min(self._window, max_lengths[window_state])
                if size <= match_length:
                    yield end - size, end, window_state, match_length
                window_state = self._next_window[suffix_links[window_state]]

    def _extend(self, last_state: int, token: int) -> int:
        """Append a token to the longest string of ``last_state`` and return the resulting state."""
        if token in self._moves[last_state]:
            return self._solid_target(last_state, token)
        new_state = self._add({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer strings."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _by_length(self) -> list[int]:
        """Return non-root states sorted by length, so each follows its suffix link target."""
        return sorted(range(1, len(self._moves)), key=self._longest.__getitem__)

    def _window_states(self, items: Sequence[Sequence[int]]) -> dict[int, list[int]]:
        """Map each window's state to its source items. A state represents at most one window."""
        window_states = list(range(len(self._moves)))
        for state in self._by_length():
            if self._longest[self._link[state]] >= self._window:
                window_states[state] = window_states[self._link[state]]
        items_by_state: dict[int, list[int]] = {}
        for item_index, tokens in enumerate(items):
            prefix_states = [0]
            for token in tokens:
                prefix_states.append(self._moves[prefix_states[-1]][token])
            end_states = prefix_states[max(1, min(self._window, len(tokens))) :]
            for state in {window_states[end_state] for end_state in end_states}:
                items_by_state.setdefault(state, []).append(item_index)
        return items_by_state

    def _nearest_window_states(self) -> list[int]:
        """Return the first window state on each state's suffix link chain, or 0 if none exists."""
        nearest = [0] * len(self._moves)
        for state in self._by_length():
            nearest[state] = (
                state if state in self.items_of else nearest[self._link[state]]
            )
        return nearest
