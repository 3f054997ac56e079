"""One deterministic automaton for many regular expressions.

The expressions become one nondeterministic automaton that may start a match at any byte. The
subset construction makes it deterministic and Moore's refinement makes it minimal. The result
is a transition array: row = state, column = byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _constants as op
from re import _parser as parser

import numpy as np

START, HIT = 0, 1


class _Nfa:
    """Moves on bytes (`steps`) and without one (`free`), by state."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, items: Iterable, at: int, any_case: bool) -> int:
        """Append parsed items behind state `at`; returns the state behind them."""
        for kind, value in items:
            if kind in (op.LITERAL, op.IN):
                chars = _bytes([(kind, value)] if kind is op.LITERAL else value, any_case)
                after = self.state()
                self.steps[at].append((chars, after))
            elif kind is op.SUBPATTERN:
                _, flags, _, inner = value
                after = self.add(inner, at, any_case or bool(flags & re.IGNORECASE))
            elif kind is op.BRANCH:
                after = self.state()
                for way in value[1]:
                    self.free[self.add(way, at, any_case)].append(after)
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                after = at
                for _ in range(least):
                    after = self.add(inner, after, any_case)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.free[after].append(loop)
                    self.free[self.add(inner, loop, any_case)].append(loop)
                    after = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[after].append(end)
                        after = self.add(inner, after, any_case)
                    self.free[after].append(end)
                    after = end
            else:
                raise ValueError(f"not supported in a scanned rule: {kind}")
            at = after
        return at

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            new = [x for x in self.free[todo.pop()] if x not in found]
            found.update(new)
            todo += new
        return frozenset(found)


def _bytes(items: Iterable, any_case: bool) -> frozenset[int]:
    """The ASCII bytes that a literal or a character class stands for."""
    found: set[int] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"not supported in a scanned rule: {kind}")
    if any_case:
        found |= {ord(f(chr(x))) for x in found for f in (str.lower, str.upper)}
    if max(found) > 127:
        raise ValueError("scanned rules name ASCII characters only")
    return frozenset(found)


def compile_rules(expressions: Iterable[str]) -> np.ndarray:
    """Transition array whose state ``HIT`` is reached, and kept, once any expression has matched.

    Supported are ASCII literals, classes, groups, alternatives, greedy repeats and (?i:...).
    """
    nfa = _Nfa()
    start = nfa.state()
    ends = {nfa.add(parser.parse(x), start, False) for x in expressions}
    first = nfa.closure([start])
    rows: list[list[int]] = [[0] * 256, [HIT] * 256]
    number, todo = {first: START}, [first]
    while todo:
        subset = todo.pop()
        moves: list[set[int]] = [{start} for _ in range(256)]
        for state in subset:
            for chars, after in nfa.steps[state]:
                for byte in chars:
                    moves[byte].add(after)
        seen: dict[frozenset[int], int] = {}
        for byte, states in enumerate(map(frozenset, moves)):
            if states not in seen:
                target = nfa.closure(states)
                if ends & target:
                    seen[states] = HIT
                else:
                    if target not in number:
                        number[target] = len(rows)
                        rows.append([0] * 256)
                        todo.append(target)
                    seen[states] = number[target]
            rows[number[subset]][byte] = seen[states]
    return _minimal(np.array(rows))


def _minimal(table: np.ndarray) -> np.ndarray:
    """The same automaton with states merged that no input tells apart."""
    columns = np.unique(table, axis=1)
    group = np.zeros(len(table), np.int64)
    group[HIT] = 1
    while True:
        _, refined = np.unique(np.c_[group, group[columns]], axis=0, return_inverse=True)
        refined = refined.ravel()
        if refined.max() == group.max():
            break
        group = refined
    # Start and hit keep their numbers.
    order = np.r_[START, HIT, np.arange(2, len(table))]
    _, first = np.unique(group[order], return_index=True)
    kept = order[np.sort(first)]
    renumbered = np.empty(group.max() + 1, np.int64)
    renumbered[group[kept]] = np.arange(len(kept))
    return renumbered[group[table[kept]]].astype(np.int32)


def linked_rows(table: np.ndarray) -> tuple[list, list]:
    """The start and the hit state as lists that lead from one to the next by byte."""
    rows: list[list] = [[] for _ in table]
    for row, targets in zip(rows, table.tolist(), strict=True):
        row += [rows[x] for x in targets]
    return rows[START], rows[HIT]
