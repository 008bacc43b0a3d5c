"""Regular expressions over bytes as one minimal deterministic automaton for all rules.

Patterns know literals, escapes, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class _Builder:
    """Nondeterministic automaton: byte edges and empty edges between numbered states."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset, int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, node, start: int) -> int:
        """Append a parsed expression behind ``start``; returns its end state."""
        kind, value = node
        if kind == "bytes":
            end = self.state()
            self.edges[start].append((value, end))
            return end
        if kind == "then":
            for part in value:
                start = self.add(part, start)
            return start
        if kind == "or":
            end = self.state()
            for part in value:
                first = self.state()
                self.empty[start].append(first)
                self.empty[self.add(part, first)].append(end)
            return end
        part, least, most = value
        for _ in range(least):
            start = self.add(part, start)
        if most is None:
            loop = self.state()
            self.empty[start].append(loop)
            self.empty[self.add(part, loop)].append(loop)
            return loop
        for _ in range(most - least):
            end = self.add(part, start)
            self.empty[start].append(end)
            start = end
        return start

    def closure(self, states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.empty[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


class _Parser:
    """Recursive descent over one pattern."""

    def __init__(self, pattern: str, ignore_case: bool):
        self.text, self.at, self.ignore_case = pattern, 0, ignore_case

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self):
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return parts[0] if len(parts) == 1 else ("or", parts)

    def sequence(self):
        parts = []
        while self.peek() not in ("", "|", ")"):
            part = self.atom()
            while self.peek() and self.peek() in "?*+{":
                part = ("repeat", (part, *self.bounds()))
            parts.append(part)
        return "then", parts

    def bounds(self) -> tuple[int, int | None]:
        sign = self.take()
        if sign == "{":
            stop = self.text.index("}", self.at)
            n, self.at = int(self.text[self.at:stop]), stop + 1
            return n, n
        return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]

    def char(self) -> int:
        c = self.take()
        if c != "\\":
            return ord(c)
        c = self.take()
        if c == "x":
            self.at += 2
            return int(self.text[self.at - 2:self.at], 16)
        return ord({"n": "\n", "t": "\t", "r": "\r"}.get(c, c))

    def atom(self):
        if self.peek() == "(":
            self.take()
            inside = self.choice()
            self.take()
            return inside
        if self.peek() != "[":
            found = {self.char()}
        else:
            self.take()
            found = set()
            while self.peek() != "]":
                low = self.char()
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.take()
                    found.update(range(low, self.char() + 1))
                else:
                    found.add(low)
            self.take()
        if self.ignore_case:
            found |= {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
        return "bytes", frozenset(found)


def _reversed(node):
    kind, value = node
    if kind == "bytes":
        return node
    if kind == "repeat":
        return kind, (_reversed(value[0]), *value[1:])
    parts = [_reversed(part) for part in value]
    return kind, parts[::-1] if kind == "then" else parts


@dataclass
class Automaton:
    """``step[state, byte]`` is the next state; bit ``r`` of ``accepts[state]``: a match of rule ``r`` ends here.

    State 0 is the start.
    """

    step: np.ndarray
    accepts: np.ndarray


def _minimal(step: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states that no continuation tells apart, by refining classes until they hold."""
    _, classes = np.unique(accepts, return_inverse=True)
    while True:
        rows = np.column_stack([classes, classes[step]])
        _, first, finer = np.unique(rows, axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == classes.max() + 1:
            break
        classes = finer
    order = np.argsort(first)
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return Automaton(number[finer][step[first[order]]], accepts[first[order]])


def compile_rules(patterns: list[tuple[str, bool]], search: bool = True, backwards: bool = False) -> Automaton:
    """One automaton for all ``(pattern, ignore_case)``, by subset construction and minimisation.

    ``search`` lets matches start anywhere; otherwise they start at the first byte.
    ``backwards`` reads the patterns from their end.
    """
    nfa = _Builder()
    start, ends = nfa.state(), {}
    for rule, (pattern, ignore_case) in enumerate(patterns):
        tree = _Parser(pattern, ignore_case).choice()
        first = nfa.state()
        nfa.empty[start].append(first)
        ends[nfa.add(_reversed(tree) if backwards else tree, first)] = rule
    begin = nfa.closure({start})
    number, todo, step = {begin: 0}, [begin], []
    while todo:
        states, todo = todo, []
        for current in states:
            targets: list[set] = [set() for _ in range(256)]
            for s in current:
                for values, target in nfa.edges[s]:
                    for b in values:
                        targets[b].add(target)
            row, known = [], {}
            for target in targets:
                key = frozenset(target)
                if key not in known:
                    known[key] = nfa.closure(key) | (begin if search else frozenset())
                    if known[key] not in number:
                        number[known[key]] = len(number)
                        todo.append(known[key])
                row.append(number[known[key]])
            step.append(row)
    accepts = [sum(1 << r for s, r in ends.items() if s in states) for states in number]
    return _minimal(np.array(step), np.array(accepts))
