"""Regular expressions compiled to one minimal deterministic automaton over bytes.

Patterns may use literals, ``\\xhh`` and escaped characters, classes with ranges,
groups, ``(?i:...)`` for ASCII letters in either case, ``|`` and the repeats ``?``,
``*``, ``+``, ``{n}``, ``{n,}`` and ``{n,m}``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

REPEAT = re.compile(r"\{(\d+)(?:(,)(\d*))?\}")


class _Parser:
    """Pattern to tree: ('set', bytes), ('cat', parts), ('or', parts) or ('repeat', part, least, most)."""

    def __init__(self, pattern: str):
        self.text, self.at, self.fold = pattern, 0, False

    def choice(self) -> tuple:
        options = [self.sequence()]
        while self.text[self.at : self.at + 1] == "|":
            self.at += 1
            options.append(self.sequence())
        return ("or", options)

    def sequence(self) -> tuple:
        parts = []
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            parts.append(self.repeated(self.atom()))
        return ("cat", parts)

    def atom(self) -> tuple:
        if self.text[self.at] == "(":
            outer, inner = self.fold, re.compile(r"\((\?i?:)?").match(self.text, self.at)
            self.at, self.fold = inner.end(), outer or inner[1] == "?i:"
            tree = self.choice()
            self.at, self.fold = self.at + 1, outer
            return tree
        if self.text[self.at] != "[":
            return self.bytes({self.character()})
        self.at += 1
        found: set[int] = set()
        while self.text[self.at] != "]":
            low = high = self.character()
            if self.text[self.at] == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self.character()
            found |= set(range(low, high + 1))
        self.at += 1
        return self.bytes(found)

    def character(self) -> int:
        c = self.text[self.at]
        self.at += 1
        if c == "\\":
            c = self.text[self.at]
            self.at += 1
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
        return ord(c)

    def bytes(self, found: set[int]) -> tuple:
        if self.fold:
            found = {ord(y) for x in found for y in (chr(x).lower(), chr(x).upper())}
        return ("set", frozenset(found))

    def repeated(self, tree: tuple) -> tuple:
        c = self.text[self.at : self.at + 1]
        if c and c in "?*+":
            self.at += 1
            return ("repeat", tree, int(c == "+"), 1 if c == "?" else None)
        if found := REPEAT.match(self.text, self.at):
            self.at = found.end()
            least = int(found[1])
            return ("repeat", tree, least, least if not found[2] else int(found[3]) if found[3] else None)
        return tree


class _Graph:
    """Nondeterministic automaton: free moves and moves on a set of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset, int] | None] = []

    def node(self) -> int:
        self.free.append([])
        self.on.append(None)
        return len(self.free) - 1

    def add(self, tree: tuple, start: int, backwards: bool) -> int:
        """Attach ``tree`` at ``start``; return where it ends."""
        kind, *rest = tree
        if kind == "set":
            end = self.node()
            self.on[start] = (rest[0], end)
            return end
        if kind == "cat":
            for part in reversed(rest[0]) if backwards else rest[0]:
                start = self.add(part, start, backwards)
            return start
        if kind == "or":
            end = self.node()
            for part in rest[0]:
                first = self.node()
                self.free[start].append(first)
                self.free[self.add(part, first, backwards)].append(end)
            return end
        part, least, most = rest
        for _ in range(least):
            start = self.add(part, start, backwards)
        end = self.node()
        for _ in range((most or least + 1) - least):
            first = self.node()
            self.free[start] += [first, end]
            last = self.add(part, first, backwards)
            if most is None:
                self.free[last] += [first, end]
            start = last
        self.free[start].append(end)
        return end

    def closure(self, nodes: set[int]) -> frozenset:
        found, open_nodes = set(nodes), list(nodes)
        while open_nodes:
            for x in self.free[open_nodes.pop()]:
                if x not in found:
                    found.add(x)
                    open_nodes.append(x)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``moves[state, byte]`` is the next state, ``accepts[state]`` a bit mask of the patterns that end there.

    State 0 is the start; ``dead`` is the state without a way out, or -1.
    """

    moves: np.ndarray
    accepts: np.ndarray
    dead: int


#: Patterns that need more states than this are rejected: subset construction can grow exponentially with their length.
MOST_STATES = 20_000


def compile_patterns(patterns: list[str], backwards: bool = False, anywhere: bool = False) -> Automaton:
    """One automaton for all patterns, by subset construction and minimisation.

    ``backwards`` reads texts from their end.  ``anywhere`` lets matches begin at every byte, not at the first only.
    Raises ``ValueError`` if the patterns need more than ``MOST_STATES`` states.
    """
    graph = _Graph()
    starts, ends = [], {}
    for i, pattern in enumerate(patterns):
        starts.append(graph.node())
        ends[graph.add(_Parser(pattern).choice(), starts[-1], backwards)] = 1 << i
    first = graph.closure(set(starts))
    states, open_states, moves = {first: 0}, [first], []
    for state in open_states:
        row: list[int] = []
        byte_sets = [graph.on[x] for x in state if graph.on[x]]
        known: dict[frozenset, int] = {}
        for byte in range(256):
            reached = frozenset(end for found, end in byte_sets if byte in found)
            if reached not in known:
                after = graph.closure(set(reached)) | (first if anywhere else frozenset())
                if after not in states:
                    if len(states) == MOST_STATES:
                        raise ValueError(f"these patterns need more than {MOST_STATES} states: {patterns}")
                    states[after] = len(states)
                    open_states.append(after)
                known[reached] = states[after]
            row.append(known[reached])
        moves.append(row)
    accepts = np.array([sum(bit for end, bit in ends.items() if end in s) for s in open_states])
    return _minimal(np.array(moves), accepts)


def _minimal(moves: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states that no continuation tells apart: split classes until every class moves alike."""
    classes = np.unique(accepts, return_inverse=True)[1]
    while True:
        _, index, finer = np.unique(np.column_stack([classes, classes[moves]]), axis=0, return_index=True, return_inverse=True)
        if len(index) == classes.max() + 1:
            break
        classes = finer.ravel()
    order = np.argsort(finer.ravel()[0] != np.arange(len(index)), kind="stable")  # the start's class first
    rank = np.argsort(order)
    table = rank[finer.ravel()[moves[index[order]]]]
    accepted = accepts[index[order]]
    stuck = np.flatnonzero((table == np.arange(len(table))[:, None]).all(axis=1) & (accepted == 0))
    return Automaton(table, accepted, int(stuck[0]) if len(stuck) else -1)
