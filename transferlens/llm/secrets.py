"""Finds secrets by regular expressions, with trigrams ruling out most texts.

From each expression follows a Boolean query: sets of trigrams, of which one
set must be in a text whole for the expression to match. Each batch of texts
gets an inverted index from those trigrams to its rows; their postings are
intersected, and only the rows left are searched with the expression itself.
An expression without trigrams that every match holds searches all rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: matches count if ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    flags: int = re.ASCII


#: Credentials by assignment, access key ids and long hexadecimal runs; then tokens of published formats.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("signed_claims", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

#: An expression's strings are listed up to this many, and character classes up to this size.
MANY, WIDE = 64, 8
Query = set[frozenset[str]]
ANY: Query = {frozenset()}


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def both(a: Query, b: Query) -> Query:
    """Texts that satisfy both queries."""
    joined = {x | y for x, y in product(a, b)}
    return joined if len(joined) <= MANY else a


def analyse(items: Iterable) -> tuple[set[str] | None, Query]:
    """All strings that a parsed expression matches, or None if there are too many, and its trigram query."""
    exact: set[str] | None = {""}
    current, query = {""}, ANY  # strings that end in what comes next; what the parts before demand
    for kind, value in items:
        found: set[str] | None = None
        demand = ANY
        if kind is op.LITERAL:
            found = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= WIDE:
            found = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            found, demand = analyse(value[3])
        elif kind is op.BRANCH:
            parts = [analyse(part) for part in value[1]]
            found = None if any(f is None for f, _ in parts) else set().union(*(f for f, _ in parts))
            demand = set().union(*(d for _, d in parts))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, part = value
            inner, inner_demand = analyse(part)
            if inner is not None and most <= 1:
                found = inner | ({""} if least == 0 else set())
            elif least:
                demand = inner_demand if inner is None else {trigrams(x) for x in inner}
                if inner is not None and least == most and len(inner) == 1:
                    found = {x * least for x in inner}
        elif kind is op.AT:
            found = {""}
        if found is not None and len(found) * len(current) <= MANY:
            current = {a + b for a, b in product(current, found)}
            exact = current if exact is not None else None
            continue
        query = both(both(query, {trigrams(x) for x in current}), demand if found is None else {trigrams(x) for x in found})
        current, exact = {""}, None
    query = both(query, {trigrams(x) for x in current})
    return exact, ANY if frozenset() in query else query


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """Sets of lower-case trigrams: every match's text holds all of at least one set. An empty set demands nothing."""
    return analyse(_parser.parse(pattern, flags))[1]


class Index:
    """An inverted index from trigrams to the rows of one batch, filled as queries ask for postings."""

    def __init__(self, texts: list[str]) -> None:
        self.texts = [t.lower() for t in texts]
        self.postings: dict[str, set[int]] = {}

    def rows(self, trigram: str) -> set[int]:
        if trigram not in self.postings:
            self.postings[trigram] = {i for i, text in enumerate(self.texts) if trigram in text}
        return self.postings[trigram]

    def candidates(self, query: Query) -> Iterable[int]:
        if frozenset() in query:
            return range(len(self.texts))
        return sorted(set().union(*(set.intersection(*map(self.rows, grams)) for grams in query)))


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` for each row: ``start``, ``end`` (exclusive), ``place`` of the rule and its ``kind``.

    Positions count code points. Each rule's matches are the leftmost that
    don't overlap; spans are sorted by start, then by the order of the rules.

    * A null or empty text has no spans.
    * Rows that repeat an id are searched one by one.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("place", pa.int32()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = [(i, r, re.compile(r.pattern, r.flags), trigram_query(r.pattern, r.flags)) for i, r in enumerate(rules)]
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = batch.slice(part, 1000)
                texts = [t or "" for t in rows["text"].to_pylist()]
                index, found = Index(texts), [[] for _ in texts]
                for place, rule, pattern, query in ready:
                    for i in index.candidates(query):
                        for m in pattern.finditer(texts[i]):
                            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                                found[i].append((m.start(), m.end(), place, rule.kind))
                spans = [[dict(zip(("start", "end", "place", "kind"), s, strict=True)) for s in sorted(f)] for f in found]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<start: long, end: long, place: int, kind: string>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
