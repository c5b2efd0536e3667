"""Toxicity scores by a factorization machine over hashed terms.

A text's terms are its words and their first letters, hashed to a fixed number
of places. Scripts without spaces don't show where words begin, so there every
few letters in a row are a term. The machine gives each term a weight and a short vector; the product
of two vectors is the weight of that pair, so that an insult counts for more
next to the mention of a group, which weights alone can't express.

The model is fitted on a bounded sample of labelled documents; scoring reads
every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 18
PREFIXES = (4, 5, 6)
#: Letters and vowel signs of scripts without spaces: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = (
    r"\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
    r"\u3005-\u3007\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
GRAMS = (1, 2, 3, 4)
#: Runs of such letters, and runs of others.
LETTERS = re.compile(rf"([{UNSPACED}]+)|((?:(?![{UNSPACED}])[^\W\d_])+)")
#: A word is cached up to this length, and so many of them, before the cache starts anew.
WORD_CHARS, CACHED_WORDS = 64, 1_000_000
#: Keeps norms of texts without known terms above 0.
TINY = 1e-9


class Terms(dict):
    """Maps a word with its marks to the places of its terms, as bytes of 32-bit numbers; kept per worker."""

    def __missing__(self, word: str) -> bytes:
        terms, unspaced = set(), False
        for run, part in LETTERS.findall(word):
            if run:
                unspaced = True
                terms.update(run[i : i + n] for n in GRAMS for i in range(len(run) - n + 1))
            else:
                terms.update(part[:n] for n in (*PREFIXES, len(part)))
        out = np.array([xxhash.xxh32_intdigest(t.encode(errors="replace")) % PLACES for t in terms], np.int32).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= WORD_CHARS and not unspaced:  # whole clauses seldom come again
            self[word] = out
        return out

    def of(self, text: str | None) -> np.ndarray:
        """The distinct places of a whole text's terms, sorted."""
        return np.unique(np.frombuffer(b"".join(map(self.__getitem__, set((text or "").lower().split()))), np.int32))


class Machine(NamedTuple):
    """A fitted factorization machine. ``table`` has a row for each place: its weight, its vector, the vector's
    squared length, and what the place adds to the squared norms of a text's weights and vectors."""

    bias: float
    table: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        weight, *vector, own, weight_norm, vector_norm = self.table[terms].sum(axis=0, dtype=np.float64)
        raw = self.bias + weight / np.sqrt(weight_norm + TINY) + (np.square(vector).sum() - own) / 2 / (vector_norm + TINY)
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def fit(terms: np.ndarray, sizes: np.ndarray, y: np.ndarray, factors: int = 8, epochs: int = 10, rates: tuple[float, float] = (0.3, 0.03), seed: int = 5) -> Machine:
    """A machine for texts of ``sizes`` terms each, one after another in ``terms``, with labels ``y`` of 0 and 1.

    All terms are weighed, by Adagrad on the log loss. Rare ones would let it
    learn the sample by heart, so steps differ: a weight's grow with how far
    the term's own labels are from the average, a vector's with how often the
    term occurs, whatever its labels, as a term may count in pairs only.
    """
    draw, mean = np.random.default_rng(seed), y.mean()
    count = np.bincount(terms, minlength=PLACES)
    # Squared difference from the expected count over its variance, which is that of one text at least.
    variance = mean * (1 - mean) * (count * (1 - count / (len(y) + 1)) + 1)
    surprise = (np.bincount(terms, np.repeat(y, sizes), PLACES) - count * mean) ** 2 / variance
    often = count / (count + 50)
    scale = np.stack([surprise, *[often] * factors]).astype(np.float32)
    values = scale * np.concatenate([np.zeros((1, PLACES)), draw.normal(0, 0.1, (factors, PLACES))]).astype(np.float32)
    squares = 1e-8 / np.maximum(scale, 1e-6) ** 2
    steps = scale * np.array([rates[0], *[rates[1]] * factors], np.float32)[:, None]
    bias, bias_squares = np.log(mean / (1 - mean)), 1e-8

    ends, batches = np.cumsum(sizes), []
    filled = draw.permutation(np.flatnonzero(sizes))
    for rows in np.array_split(filled, len(filled) // 256 + 1) if len(filled) else []:
        part = np.concatenate([terms[ends[i] - sizes[i] : ends[i]] for i in rows])
        order = np.argsort(part, kind="stable")
        places, first = np.unique(part[order], return_index=True)
        starts = np.cumsum(sizes[rows]) - sizes[rows]
        norms = [np.add.reduceat(x[part] ** 2, starts) + TINY for x in (surprise, often)]
        batches.append((part, starts, np.repeat(np.arange(len(rows)), sizes[rows])[order], places, first, 1 / np.sqrt(norms[0]), 1 / norms[1], y[rows]))
    for _ in range(epochs):
        for k in draw.permutation(len(batches)):
            part, starts, text, places, first, weight_share, pair_share, labels = batches[k]
            found = values[:, part]
            sums = np.add.reduceat(found, starts, axis=1)
            own = np.add.reduceat((found[1:] ** 2).sum(axis=0), starts)
            raw = bias + weight_share * sums[0] + pair_share * ((sums[1:] ** 2).sum(axis=0) - own) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / len(labels)
            slopes = np.concatenate([(error * weight_share)[None], error * pair_share * sums[1:]]).astype(np.float32)
            slopes = np.add.reduceat(slopes[:, text], first, axis=1)
            slopes[1:] -= values[1:, places] * np.add.reduceat((error * pair_share)[text], first)
            squares[:, places] += slopes**2
            values[:, places] -= steps[:, places] * slopes / np.sqrt(squares[:, places])
            bias_squares += error.sum() ** 2
            bias -= 0.1 * error.sum() / np.sqrt(bias_squares)
    table = np.stack([*values, (values[1:] ** 2).sum(axis=0), surprise**2, often**2], axis=1)
    return Machine(float(bias), table.astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> Machine:
    """Fits a machine on about ``sample_rows`` of the rows of ``docs`` that ``labels`` marks (``doc_id``, ``toxic``).

    The sample is drawn by a hash of the id. An id with several labels is toxic
    if one of them says so; null labels don't count. Without rows of both
    labels, every score is that of the only label seen, or 0.
    """
    labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(labels, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in batches:
            found = [terms.of(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(found, pa.list_(pa.int32()))], ["doc_id", "toxic", "terms"])

    sample = rows.select("doc_id", "toxic", "text").mapInArrow(run, "doc_id long, toxic int, terms array<int>").toArrow().sort_by("doc_id")
    y = sample["toxic"].to_numpy().astype(np.float64)
    if y.sum() in (0, len(y)):
        return Machine(30.0 if y.any() else -30.0, np.zeros((PLACES, 4), np.float32))
    terms = sample["terms"].combine_chunks()
    return fit(terms.flatten().to_numpy(), terms.value_lengths().to_numpy(), y)


def toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc`` (all columns of ``docs`` as a struct) and ``score``, from 0 to 1, for each row. A null text is empty."""

    # Only texts go to Python and only scores come back; the other columns stay where they are.
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = Terms()
        for texts in batches:
            yield pa.array([machine.score(terms.of(t.as_py())) for t in texts], pa.float64())

    return docs.select(F.struct("*").alias("doc"), score("text").alias("score"))
