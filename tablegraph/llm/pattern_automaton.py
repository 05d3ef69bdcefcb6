"""Regular expressions over bytes, compiled together into one table of transitions.

Supported: characters, ``\\xHH`` and other escapes, classes with ranges, groups, ``|``,
``?``, ``*``, ``+`` and ``{m}``, ``{m,}``, ``{m,n}``.  A set of places in the expressions
becomes one state (subset construction), and states that no text can tell apart are
merged.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

ALL = frozenset(range(256))

Node = tuple


class _Parser:
    def __init__(self, pattern: str, either_case: bool):
        self.text, self.at, self.either_case = pattern, 0, either_case

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self) -> Node:
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return options[0] if len(options) == 1 else ("any", options)

    def sequence(self) -> Node:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.item()))
        return ("all", parts)

    def repeated(self, node: Node) -> Node:
        while (c := self.peek()) and c in "?*+{":
            self.take()
            if c == "{":
                end = self.text.index("}", self.at)
                least, comma, most = self.text[self.at : end].partition(",")
                self.at = end + 1
                node = ("repeat", node, int(least), int(most) if most else None if comma else int(least))
            else:
                node = ("repeat", node, int(c == "+"), 1 if c == "?" else None)
        return node

    def item(self) -> Node:
        c = self.take()
        if c == "(":
            node = self.choice()
            self.take()
            return node
        if c == "[":
            return ("byte", self.byte_class())
        if c == ".":
            return ("byte", ALL - {10})
        return ("byte", self.cases({self.escaped() if c == "\\" else ord(c)}))

    def escaped(self) -> int:
        c = self.take()
        if c == "x":
            self.at += 2
            return int(self.text[self.at - 2 : self.at], 16)
        return {"n": 10, "t": 9, "r": 13}.get(c, ord(c))

    def cases(self, found: set[int]) -> frozenset[int]:
        return frozenset(found | {b ^ 32 for b in found if chr(b).isalpha()} if self.either_case else found)

    def byte_class(self) -> frozenset[int]:
        negated = self.peek() == "^" and bool(self.take())
        found: set[int] = set()
        while (c := self.take()) != "]":
            low = self.escaped() if c == "\\" else ord(c)
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                c = self.take()
                found |= set(range(low, (self.escaped() if c == "\\" else ord(c)) + 1))
            else:
                found.add(low)
        return ALL - self.cases(found) if negated else self.cases(found)


def parse(pattern: str, either_case: bool = False) -> Node:
    """The tree of an expression; with ``either_case``, letters match both of their cases."""
    return _Parser(pattern, either_case).choice()


def backwards(node: Node) -> Node:
    """The expression of the same texts read from the end."""
    kind, part = node[:2]
    if kind == "byte":
        return node
    if kind == "repeat":
        return (kind, backwards(part), *node[2:])
    return (kind, [backwards(x) for x in (reversed(part) if kind == "all" else part)])


class _Places:
    """Places in the expressions, with steps on a byte and free steps."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def new(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, node: Node, start: int) -> int:
        """Lay an expression from ``start`` on and return where it ends."""
        kind, part = node[:2]
        if kind == "byte":
            end = self.new()
            self.steps[start].append((part, end))
            return end
        if kind == "all":
            for x in part:
                start = self.add(x, start)
            return start
        if kind == "any":
            end = self.new()
            for x in part:
                self.free[self.add(x, start)].append(end)
            return end
        _, _, least, most = node
        for _ in range(least):
            start = self.add(part, start)
        end = self.new()
        self.free[start].append(end)
        if most is None:
            self.free[self.add(part, end)].append(end)
        for _ in range((most or least) - least):
            start = self.add(part, start)
            self.free[start].append(end)
        return end

    def reach(self, places: set[int]) -> frozenset[int]:
        found, rest = set(places), list(places)
        while rest:
            for x in self.free[rest.pop()]:
                if x not in found:
                    found.add(x)
                    rest.append(x)
        return frozenset(found)


class Automaton:
    """``table[state, byte]`` is the next state, from state 0; -1 where no match is left.

    ``ends[state]`` lists the expressions that match up to here.
    """

    def __init__(self, nodes: Sequence[Node], anywhere: bool):
        """``anywhere``: matches may begin at any byte, not only at the first."""
        places, finals = _Places(), {}
        root = places.new()
        for k, node in enumerate(nodes):
            start = places.new()
            places.free[root].append(start)
            finals[places.add(node, start)] = k
        # Bytes that every step treats alike share a column.
        kinds: dict[tuple, list[int]] = {}
        sets = list({s for steps in places.steps for s, _ in steps})
        for b in range(256):
            kinds.setdefault(tuple(b in s for s in sets), []).append(b)
        columns = list(kinds.values())
        first = places.reach({root})
        number, todo, rows = {first: 0}, [first], []
        while todo:
            state, row = todo.pop(0), []
            for column in columns:
                to = {t for x in state for s, t in places.steps[x] if column[0] in s}
                to = places.reach(to | ({root} if anywhere else set()))
                if to and to not in number:
                    number[to] = len(number)
                    todo.append(to)
                row.append(number[to] if to else -1)
            rows.append(row)
        ends = [tuple(sorted(finals[x] for x in state if x in finals)) for state in number]
        self.table, self.ends = self._merged(np.array(rows), ends, columns)

    @staticmethod
    def _merged(rows: np.ndarray, ends: list[tuple[int, ...]], columns: list[list[int]]) -> tuple[np.ndarray, list[tuple[int, ...]]]:
        """Merge states that agree on their ends and, however far, on what follows."""
        group = np.unique([str(e) for e in ends], return_inverse=True)[1]
        while True:
            follow = np.where(rows < 0, -1, group[rows])
            finer = np.unique(np.column_stack([group, follow]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == group.max():
                break
            group = finer
        _, member = np.unique(group, return_index=True)
        order = np.argsort(member)  # state 0 stays first
        new = np.argsort(order)[group]
        table = np.empty((len(member), 256), np.int32)
        for k, column in enumerate(columns):
            to = rows[np.sort(member), k]
            table[:, column] = np.where(to < 0, -1, new[to])[:, None]
        return table, [ends[i] for i in np.sort(member)]

    def rows(self) -> list[list]:
        """The table as linked rows: ``row[byte]`` is the next row or None, ``row[256]`` the ends."""
        linked: list[list] = [[] for _ in self.ends]
        for row, to, end in zip(linked, self.table.tolist(), self.ends):
            row.extend(linked[t] if t >= 0 else None for t in to)
            row.append(end)
        return linked
