"""A suffix automaton over the words of many short texts, with their windows marked.

The automaton knows every run of words that stands in one of the texts. Reading a longer text word by
word, it keeps the longest run that ends at the current word, at a cost that does not depend on the
number of texts. A window is a run of a fixed number of words, or a whole text that is shorter.
"""

from __future__ import annotations

from collections.abc import Iterator


class SuffixAutomaton:
    def __init__(self, texts: list[tuple[str | None, list[bytes]]], window: int):
        """``texts`` are (name, words); texts without words are passed over."""
        self.steps: list[dict[bytes, int]] = [{}]
        self.longest = [0]
        self.shorter = [0]
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.windows = self._mark(texts, window)
        self.nearest = self._nearest()

    def _add(self, longest: int, steps: dict[bytes, int], shorter: int) -> int:
        self.longest.append(longest)
        self.steps.append(steps)
        self.shorter.append(shorter)
        return len(self.steps) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state behind ``word`` that holds no run longer than one more than ``state``'s."""
        after = self.steps[state][word]
        if self.longest[after] == self.longest[state] + 1:
            return after
        copy = self._add(self.longest[state] + 1, dict(self.steps[after]), self.shorter[after])
        self.shorter[after] = copy
        while self.steps[state].get(word) == after:
            self.steps[state][word] = copy
            if state == 0:
                break
            state = self.shorter[state]
        return copy

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.steps[state]:
            return self._split(state, word)
        new = self._add(self.longest[state] + 1, {}, 0)
        while word not in self.steps[state]:
            self.steps[state][word] = new
            if state == 0:
                return new
            state = self.shorter[state]
        self.shorter[new] = self._split(state, word)
        return new

    def _mark(self, texts, window: int) -> dict[int, dict[int, set]]:
        """For the states that hold windows: the names of the texts with each, by number of words."""
        found: dict[int, dict[int, set]] = {}
        for name, words in texts:
            size, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.steps[state][word]
                while self.longest[self.shorter[state]] >= size:
                    state = self.shorter[state]
                if at >= size:
                    found.setdefault(state, {}).setdefault(size, set()).add(name)
        return found

    def _nearest(self) -> list[int]:
        """For each state itself, or the longest of its shorter ones, that holds windows; 0 for none."""
        nearest = [0] * len(self.steps)
        for state in sorted(range(1, len(self.steps)), key=self.longest.__getitem__):
            nearest[state] = state if state in self.windows else nearest[self.shorter[state]]
        return nearest

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """(start, end, names) for every window that stands in ``words``, by its end."""
        steps, shorter, longest, nearest = self.steps, self.shorter, self.longest, self.nearest
        state = size = 0
        for end, word in enumerate(words, 1):
            after = steps[state].get(word)
            while after is None and state:
                state = shorter[state]
                size = longest[state]
                after = steps[state].get(word)
            if after is None:
                continue
            state = after
            size += 1
            holder = nearest[state]
            while holder:
                for length, names in self.windows[holder].items():
                    if length <= size:
                        yield end - length, end, names
                holder = nearest[shorter[holder]]
