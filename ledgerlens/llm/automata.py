"""Probabilistic automata learned from example strings by merging compatible prefix-tree states."""

from __future__ import annotations

from math import log, sqrt


class Automaton:
    """A deterministic automaton whose states hold counts of passes, ends and next characters."""

    def __init__(self, strings: list[str], strictness: float = 0.05, unseen: float = 0.01):
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[dict[str, int]] = [{}]
        self.ends = [0]
        self.passes = [0]
        self.unseen = unseen
        self._spread = sqrt(0.5 * log(2 / strictness))
        for string in strings:
            self._add(string)
        self._merge_states()

    def _add(self, string: str) -> None:
        state = 0
        for c in string:
            self.passes[state] += 1
            self.taken[state][c] = self.taken[state].get(c, 0) + 1
            if c not in self.next[state]:
                self.next[state][c] = len(self.next)
                self.next.append({})
                self.taken.append({})
                self.ends.append(0)
                self.passes.append(0)
            state = self.next[state][c]
        self.passes[state] += 1
        self.ends[state] += 1

    def _alike(self, a: int, b: int) -> bool:
        """Hoeffding's test on the end and next-character frequencies of two states and of all that follow."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            m, n = self.passes[a], self.passes[b]
            bound = self._spread * (1 / sqrt(m) + 1 / sqrt(n))
            if abs(self.ends[a] / m - self.ends[b] / n) > bound:
                return False
            for c in {*self.taken[a], *self.taken[b]}:
                if abs(self.taken[a].get(c, 0) / m - self.taken[b].get(c, 0) / n) > bound:
                    return False
                if c in self.next[a] and c in self.next[b]:
                    waiting.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            self.passes[a] += self.passes[b]
            self.ends[a] += self.ends[b]
            for c, target in self.next[b].items():
                self.taken[a][c] = self.taken[a].get(c, 0) + self.taken[b][c]
                if c in self.next[a]:
                    waiting.append((self.next[a][c], target))
                else:
                    self.next[a][c] = target

    def _merge_states(self) -> None:
        """Settle states in breadth-first order: each joins the first settled state it resembles, or settles itself."""
        settled = [0]
        while True:
            edge = next(((s, c, t) for s in settled for c, t in sorted(self.next[s].items()) if t not in settled), None)
            if edge is None:
                return
            source, c, state = edge
            match = next((s for s in settled if self._alike(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.next[source][c] = match
                self._fold(match, state)

    def score(self, string: str) -> float:
        """Mean log-probability per character, the end included; unseen steps get a small floor."""
        state, total = 0, 0.0
        for c in string:
            passes = max(1, self.passes[state])
            total += log(max(self.taken[state].get(c, 0) / passes, self.unseen / 64))
            state = self.next[state].get(c, state)
        return (total + log(max(self.ends[state] / max(1, self.passes[state]), self.unseen / 64))) / (len(string) + 1)
