"""Probabilistic automata learned from examples by merging prefix-tree states.

The examples form a prefix tree with counts. States whose continuations agree
within a statistical bound are merged, which turns long stretches of random
characters into loops while fixed parts of a format stay a chain of states.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

#: First characters that are symbols of their own; later ones count by class.
PREFIX = 4
#: Symbols that a class of unseen characters is spread over when smoothing.
_ALPHABET = 40


def symbols(value: str) -> list[str]:
    """A value as symbols: its first characters, then character classes."""
    out = list(value[:PREFIX])
    for c in value[PREFIX:]:
        out.append("a" if c in "abcdef" else "g" if c.islower() else "0" if c.isdigit() else "A" if c.isupper() else c)
    return out


class _State:
    __slots__ = ("count", "end", "next", "seen")

    def __init__(self) -> None:
        self.count, self.end = 0, 0
        self.next: dict[str, _State] = {}
        self.seen: dict[str, int] = {}


def _differ(f1: int, n1: int, f2: int, n2: int, bound: float) -> bool:
    return n1 > 0 and n2 > 0 and abs(f1 / n1 - f2 / n2) > bound * (1 / math.sqrt(n1) + 1 / math.sqrt(n2))


def _compatible(a: _State, b: _State, bound: float) -> bool:
    """Do both states, and all they lead to, continue alike?"""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        if _differ(a.end, a.count, b.end, b.count, bound):
            return False
        for s in a.seen.keys() | b.seen.keys():
            if _differ(a.seen.get(s, 0), a.count, b.seen.get(s, 0), b.count, bound):
                return False
            if s in a.next and s in b.next and b.next[s].count > 1 and a.next[s] is not a:
                pairs.append((a.next[s], b.next[s]))
    return True


def _fold(into: _State, tree: _State) -> None:
    """Add the counts of a tree-shaped part to the automaton from ``into`` on."""
    pairs = [(into, tree)]
    while pairs:
        a, b = pairs.pop()
        a.count += b.count
        a.end += b.end
        for s, n in b.seen.items():
            a.seen[s] = a.seen.get(s, 0) + n
        for s, child in b.next.items():
            if s in a.next:
                pairs.append((a.next[s], child))
            else:
                a.next[s] = child


class Automaton:
    """States as dictionaries: transition chances and targets."""

    def __init__(self, examples: Iterable[str], confidence: float = 0.01) -> None:
        root = _State()
        for example in examples:
            state = root
            state.count += 1
            for s in symbols(example):
                state.seen[s] = state.seen.get(s, 0) + 1
                state = state.next.setdefault(s, _State())
                state.count += 1
            state.end += 1
        bound = math.sqrt(0.5 * math.log(2 / confidence))
        settled, known = [root], {id(root)}
        while True:
            open_ = [(child.count, s, state, child) for state in settled for s, child in state.next.items() if id(child) not in known]
            if not open_:
                break
            _, s, parent, child = max(open_, key=lambda x: (x[0], x[1]))
            match = next((state for state in settled if _compatible(state, child, bound)), None)
            if match is None:
                settled.append(child)
                known.add(id(child))
            else:
                parent.next[s] = match
                _fold(match, child)
        place = {id(state): k for k, state in enumerate(settled)}
        self.counts = [(state.count, state.end, dict(state.seen)) for state in settled]
        self.targets = [{s: place[id(t)] for s, t in state.next.items()} for state in settled]

    def log_likelihood(self, value: str) -> float:
        """Mean log chance per symbol, the end included; unseen continuations keep a small chance."""
        state, total, parts = 0, 0.0, symbols(value)
        for s in parts:
            count, _, seen = self.counts[state]
            total += math.log((seen.get(s, 0) + 1 / _ALPHABET) / (count + 1))
            state = self.targets[state].get(s, state)
        count, end, _ = self.counts[state]
        return (total + math.log((end + 1 / _ALPHABET) / (count + 1))) / (len(parts) + 1)
