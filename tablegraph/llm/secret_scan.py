"""Find credentials in whole texts with one automaton for all rules.

Each byte of a text moves the automaton once, whatever the number of rules.  Where it
reports that a rule matches, small automata of that rule alone find where the match begins
(reading backwards) and how far it goes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tablegraph.llm.pattern_automaton import Automaton, backwards, parse


class Rule(NamedTuple):
    """Text that matches ``lead`` then ``secret``, where the secret has at least ``least`` bytes.

    Letters of the lead match in either case.  A match that is too short is passed over whole.
    Where ``tail`` follows the secret, the match includes it.
    """

    kind: str
    lead: str
    secret: str
    least: int = 1
    tail: str = ""


RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 8),
    Rule("access", "", "AKIA[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{32,}", 32),
    # The whole key up to its END line; the BEGIN line alone if none follows before other dashes of that kind.
    Rule("private_key", "", "-----BEGIN [A-Z ]*PRIVATE KEY-----", tail="([^-]|-{1,4}[^-])*-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
]

SPANS = "array<struct<kind:string,start:int,end:int>>"


class Scanner:
    """All rules, compiled on the driver and unpacked by each task."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = list(rules)
        leads = [parse(r.lead, either_case=True) for r in rules]
        whole = [("all", [lead, parse(r.secret)]) for lead, r in zip(leads, rules)]
        self.all = Automaton(whole, anywhere=True)
        tails = [("repeat", parse(r.tail), 0, 1) for r in rules]
        self.single = [(Automaton([backwards(w)], False), Automaton([("all", [w, tail])], False), Automaton([lead], False)) for w, lead, tail in zip(whole, leads, tails)]
        self.unpacked: tuple | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"unpacked": None}

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """Every match as (start, rule number, end) in code points, in rising order."""
        if not text:
            return []
        if not self.unpacked:
            self.unpacked = self.all.rows()[0], [tuple(a.rows()[0] for a in x) for x in self.single]
        row, single = self.unpacked
        data, found, passed = text.encode(), [], [0] * len(self.rules)
        for i, byte in enumerate(data):
            row = row[byte]
            if row[256]:
                for k in row[256]:
                    if i >= passed[k]:
                        back, forth, lead = single[k]
                        begin = i + 1 - _longest(back, data, range(i, passed[k] - 1, -1))
                        if begin <= i:
                            end = begin + _longest(forth, data, range(begin, len(data)))
                            secret = begin + _longest(lead, data, range(begin, end))
                            passed[k] = end
                            if end - secret >= self.rules[k].least:
                                found.append((begin, k, end))
        found.sort()
        if not text.isascii():
            points = _code_points(data, sorted({x for a, _, b in found for x in (a, b)}))
            found = [(points[a], k, points[b]) for a, k, b in found]
        return found


def _code_points(data: bytes, offsets: list[int]) -> dict[int, int]:
    """How many characters stand before each of some rising byte offsets."""
    points, last, count = {}, 0, 0
    for offset in offsets:
        count += len(data[last:offset].decode())
        points[offset] = count
        last = offset
    return points


def _longest(row: list, data: bytes, places: range) -> int:
    """Length of the longest match that reads these places of the data in order; 0 if there is none."""
    best = 0
    for n, i in enumerate(places, 1):
        row = row[data[i]]
        if row is None:
            break
        if row[256]:
            best = n
    return best


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = tuple(RULES), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and spans: kind, start and end (exclusive) in code points, by start, then in the order of the rules.

    Matches of one rule do not overlap; those of different rules may.  A null or empty text has none.
    Every row has a row of its own in the result, also where ids repeat or are null.
    """
    scanner = Scanner(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in scanner.spans(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(docs[id_column].cast("long"), docs[text_column]).mapInArrow(run, f"doc_id long, spans {SPANS}")
