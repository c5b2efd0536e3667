"""Compares how often the sources of a language use each term.

A source gives each term a smoothed probability, which depends only on how
often the term occurs there. So terms are written as indicator columns, one for
each source and number of occurrences, and the product of these columns with
their transpose counts the terms that two sources use so and so often. The
divergence of two sources is the sum over that table of what each cell costs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transferlens.session import staged

#: Probabilities are whole billionths.
UNIT = 1_000_000_000
#: So many terms share one matrix product, and so many sums are held before a task passes them on.
BLOCK_TERMS, HELD = 512, 300_000
#: Maps UTF-8 bytes to lower case and all bytes that aren't in terms to spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``docs`` that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: defaultdict[tuple, Counter] = defaultdict(Counter)
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                terms = text.as_py().translate(TERM_BYTES).split()
                seen = set(terms)
                held -= len(sums[lang, source]) + len(sums[lang, source, "docs"])
                sums[lang, source].update(terms)
                sums[lang, source, "docs"].update(seen)
                held += len(sums[lang, source]) + len(sums[lang, source, "docs"])
                if held > HELD:
                    yield from out(sums)
                    held = 0
        yield from out(sums)

    def out(sums: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, source in [k for k in sums if len(k) == 2]:
            count, docs = sums[lang, source], sums[lang, source, "docs"]
            terms = list(count)
            for at in range(0, len(terms), 10_000):
                part = terms[at : at + 10_000]
                columns = [[lang] * len(part), [source] * len(part), [t.decode() for t in part], [count[t] for t in part], [docs[t] for t in part]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
        sums.clear()

    kinds, names = [pa.string()] * 3 + [pa.int64()] * 2, ["lang", "source", "term", "n", "docs"]
    found = docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def probability(count: int, total: int, terms: int) -> int:
    """Smoothed share of a term in billionths."""
    return 1 + UNIT * (count + 1) // (total + terms)


def probability_column(count: Column, total: Column, terms: Column) -> Column:
    """As :func:`probability`, with decimals that hold every product exactly."""
    wide = lambda c: c.cast("decimal(20,0)")
    return 1 + F.call_function("div", wide(count + 1) * F.lit(UNIT), wide(total + terms))


def cost(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term costs that has ``p`` in one source and ``q`` in the other, rounded down."""
    return (p - q) ** 2 // q


class Groups:
    """The sources of each language, with what their probabilities depend on."""

    def __init__(self, rows: list) -> None:
        self.sources: dict[str, list[str]] = defaultdict(list)
        self.totals: dict[str, list[int]] = defaultdict(list)
        self.terms = {r.lang: r.terms for r in rows}
        for r in sorted(rows, key=lambda r: (r.lang, r.source)):
            self.sources[r.lang].append(r.source)
            self.totals[r.lang].append(r.total)

    def block_sums(self, lang: str, counts: np.ndarray) -> np.ndarray:
        """Cost of each source against each other, summed over the terms that are the rows of ``counts``."""
        ones, prices, starts = [], [], [0]
        for k, total in enumerate(self.totals[lang]):
            levels, which = np.unique(counts[:, k], return_inverse=True)
            ones.append(np.arange(len(levels)) == which[:, None])
            prices += [probability(int(c), total, self.terms[lang]) for c in levels]
            starts.append(len(prices))
        prices = np.array(prices, "i8")
        out = np.zeros((len(ones), len(ones)), "i8")
        for k, mine in enumerate(ones):  # a source's columns at a time, so that a table stays small
            for first in range(0, len(ones), 32):
                last = min(first + 32, len(ones))
                other = np.concatenate(ones[first:last], axis=1).astype("f4")
                tables = (mine.T.astype("f4") @ other).astype("i8")  # counts of up to BLOCK_TERMS, exact in this type
                there = prices[starts[first] : starts[last]]
                sums = (tables * cost(prices[starts[k] : starts[k + 1], None], there)).sum(axis=0)
                out[k, first:last] = np.add.reduceat(sums, np.array(starts[first:last]) - starts[first])
        return out


def pair_sums(terms: DataFrame, groups: Groups) -> DataFrame:
    """``lang``, ``source``, ``item`` and the ``value`` summed over the terms of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            uses = batch["uses"].to_pylist()
            for lang in set(langs):
                place = {s: k for k, s in enumerate(groups.sources[lang])}
                rows = [u for u, x in zip(uses, langs, strict=True) if x == lang]
                for at in range(0, len(rows), BLOCK_TERMS):
                    part = rows[at : at + BLOCK_TERMS]
                    counts = np.zeros((len(part), len(place)), "i8")
                    for row, used in zip(counts, part, strict=True):
                        for use in used:
                            row[place[use["source"]]] = use["n"]
                    sums[lang] = sums.get(lang, 0) + groups.block_sums(lang, counts)
        for lang, values in sums.items():
            names = groups.sources[lang]
            for name, row in zip(names, values, strict=True):
                columns = [pa.array([lang] * len(names)), pa.array([name] * len(names)), pa.array(names), pa.array(row)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "item", "value"])

    return terms.mapInArrow(run, "lang string, source string, item string, value long")


def divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """How each source of a language differs from the others: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of letters, where A to Z count as lower case and every
    character beyond ASCII as a letter. A language keeps the terms found in at
    least ``least_docs`` of its documents. Part ``pair`` has a row for each
    other source of the language, the most different first; part ``term`` has
    the ``top`` terms that a source uses more than its language does.

    * A null text, language or source counts as an empty one.
    * A source without terms is compared as one that uses all terms equally.
    * A language without kept terms has pairs of value 0.
    * Rows that repeat an id are documents of their own; an empty table gives an empty table.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_term = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("uses"),
    )
    # One entry for each source that uses a term. Terms that occur about equally often lie together, so that blocks of them have few columns.
    kept = by_term.filter(F.col("docs") >= least_docs).drop("docs")
    kept = staged(kept.sortWithinPartitions("lang", "lang_n"), "divergence-terms")

    uses = kept.select("lang", "term", "lang_n", F.inline("uses"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    groups = staged(groups, "divergence-sources")
    # The result has a row for each pair of a language's sources, so their list is no longer than the root of the result.
    sums = pair_sums(kept.select("lang", "uses"), Groups(groups.collect()))
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"]).withColumn("part", F.lit("pair"))

    priced = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        probability_column(F.col("n"), F.col("total"), F.col("terms")).alias("p"), probability_column(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    terms = priced.filter("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"), F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    out = ranked(pairs).unionByName(ranked(terms).filter(F.col("rank") <= top))
    return out.select("lang", "source", "part", "item", "value", "rank")
