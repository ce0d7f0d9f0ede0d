"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and their beginnings, hashed to 32 bits, so that inflected forms
share a term. The machine adds a weight for each term of a document and, for each
pair of its terms, the product of their learned factors. So it can tell an insult
beside a group's name from either alone, which additive weights cannot.

Training uses a bounded sample of labelled documents. Terms enter the model if
their share of toxic documents departs from the sample's by a set number of
standard errors. So do terms that are neutral alone, such as a group's name, but
change the share among the documents with one of those terms. All others score nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.arrays import EncodedWords, as_binary, by_size, offsets

STEMS = (4, 5, 6)
THRESHOLD = 0.7
_letters = re.compile(r"[^\W\d_]+").findall


def terms(word: bytes) -> set[int]:
    """Hashes of the letter runs of a word, in lower case, and of their beginnings."""
    found = set()
    for run in _letters(word.decode().lower()):
        found.add(run)
        found.update(run[:n] + "*" for n in STEMS if len(run) >= n)
    return {xxhash.xxh32_intdigest(t) for t in found}


def is_held_out(doc_id: Column) -> Column:
    """True for the third of documents that never teach the model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def departures_beside(chosen: np.ndarray, documents: list[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """How far each of ``size`` terms moves the toxic share of the documents with a chosen term, at most.

    In standard errors of that share. Pairs too rare to expect five toxic and five
    clean documents count as 0. ``documents`` hold term numbers.
    """
    most, number = np.zeros(size), np.full(size, -1, np.int32)
    number[chosen] = np.arange(len(chosen))
    held_by = [n[n >= 0] for n in map(number.__getitem__, documents)]
    which = np.concatenate([*held_by, np.zeros(0, np.int32)])
    order = np.argsort(which, kind="stable")
    holder = np.repeat(np.arange(len(documents)), [len(h) for h in held_by])[order]
    edge = offsets(np.bincount(which, minlength=len(chosen)))

    def counted(held: np.ndarray) -> np.ndarray:
        """How many of these documents hold each term."""
        total = np.zeros(size, np.int64)
        for at in range(0, len(held), 1000):
            total += np.bincount(np.concatenate([documents[i] for i in held[at:at + 1000].tolist()]), minlength=size)
        return total

    for low, high in zip(edge, edge[1:]):
        held = holder[low:high]
        share = float(labels[held].mean())
        if len(held) * min(share, 1 - share) < 5:
            continue
        toxic = counted(held[labels[held] > 0])
        seen = toxic + counted(held[labels[held] == 0])
        often = np.flatnonzero(seen * min(share, 1 - share) >= 5)
        errors = np.abs(toxic[often] - share * seen[often]) / np.sqrt(seen[often] * share * (1 - share))
        most[often] = np.maximum(most[often], errors)
    return most


class TermPairs:
    """A fitted factorization machine: hashed terms with a weight and factors each."""

    def __init__(self, vocabulary: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray):
        self.vocabulary, self.bias, self.weights, self.factors = vocabulary, bias, weights, factors

    def scores(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        """Probability of a toxic label for ``n`` documents with these (document, term) places."""
        return self._scored(rows, columns, n)[0]

    def _scored(self, rows: np.ndarray, columns: np.ndarray, n: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """The scores, and for each factor its sum over a document's terms.

        The products of all pairs of terms are half of what the squared sum has beyond the squares.
        """
        sums = [np.bincount(rows, f[columns], n) for f in np.ascontiguousarray(self.factors.T)]
        alone = self.weights - (self.factors ** 2).sum(1) / 2
        total = self.bias + np.bincount(rows, alone[columns], n) + sum(s ** 2 for s in sums) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30))), sums

    @classmethod
    def fit(cls, documents: list[np.ndarray], labels: np.ndarray, factors: int = 4, least_errors: float = 5.0,
            steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> TermPairs:
        """Fit on the distinct terms of each document and its label of 0 or 1."""
        n, share = len(labels), float(labels.mean()) if len(labels) else 0.0
        found = np.unique(np.concatenate([*documents, np.zeros(0, np.uint32)]))
        if not 0 < share < 1:
            return cls(found[:0], 30.0 * (2 * share - 1), np.zeros(0), np.zeros((0, factors)))
        seen, toxic = np.zeros(len(found), np.float32), np.zeros(len(found), np.float32)
        places = [np.searchsorted(found, d).astype(np.int32) for d in documents]
        for at, label in zip(places, labels):
            seen[at] += 1
            toxic[at] += label
        errors = np.abs(toxic - share * seen) / np.sqrt(seen * share * (1 - share))
        alone = (errors >= least_errors) & (seen >= 3)
        errors = np.maximum(errors * alone, departures_beside(np.flatnonzero(alone), places, labels, len(found)))
        kept = np.flatnonzero(errors >= least_errors)
        number = np.full(len(found), -1)
        number[kept] = np.arange(len(kept))
        columns = [c[c >= 0] for c in map(number.__getitem__, places)]
        rows, columns = np.repeat(np.arange(n), [len(c) for c in columns]), np.concatenate(columns)
        model = cls(found[kept], float(np.log(share / (1 - share))), np.zeros(len(kept)),
                    np.random.default_rng(0).normal(0, 0.01, (len(kept), factors)))
        values = [np.array([model.bias]), model.weights, *np.ascontiguousarray(model.factors.T)]
        mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1):
            model.bias, model.weights, model.factors = float(values[0][0]), values[1], np.array(values[2:]).T
            scores, sums = model._scored(rows, columns, n)
            error = (scores - labels) / n * 10
            slopes = [np.array([error.sum()]), np.bincount(columns, error[rows], len(kept))]
            for f, total in zip(values[2:], sums):  # each term beside the sum of the others
                slopes.append(np.bincount(columns, (error * total)[rows], len(kept)) - f * slopes[1])
            for i, slope in enumerate(slopes):
                slope = slope + decay * values[i]
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope ** 2
                values[i] = values[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
        return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_documents: int = 16_000) -> TermPairs:
    """Fit on at most ``most_documents`` labelled documents outside the held-out third.

    The sample is the labels with the lowest hash of doc_id. Only hashed terms
    reach the Spark driver. Labels that are null, and documents without one, teach nothing.
    """
    sample = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
              .select("doc_id", (F.col("toxic") > 0).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents))

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = EncodedWords(lambda new: [np.array(list(terms(w)), "<u4").tobytes() for w in new])
        texts = [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
        found = [np.unique(np.frombuffer(t, "<u4")) for t in words.join(texts)]
        column = as_binary(np.concatenate(found), np.array([len(f) for f in found]))
        return pa.RecordBatch.from_arrays([batch.column("label"), column], ["label", "terms"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
            .mapInArrow(by_size("text", extract), "label double, terms binary").toPandas())
    return TermPairs.fit([np.frombuffer(t, "<u4") for t in rows["terms"]], rows["label"].to_numpy(float))


def score_column(model: TermPairs, limit: int = 1_000_000) -> Callable:
    """A function of a text column that gives scores from 0 to 1; null counts as empty.

    Texts are scored about ``limit`` bytes at a time; a longer one alone.
    """
    place = {t: i for i, t in enumerate(model.vocabulary.tolist())}
    words = EncodedWords(lambda new: [
        np.array([place[t] for t in terms(w) if t in place], "<i4").tobytes() for w in new])

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts, out = column.cast(pa.binary()), []
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            edge = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1).tolist(), len(texts)]
            for start, end in zip(edge, edge[1:]):
                parts = words.join([(t or b"").split() for t in texts.slice(start, end - start).to_pylist()])
                found = [np.unique(np.frombuffer(p, "<i4")) for p in parts]
                rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
                out.append(model.scores(rows, np.concatenate([*found, np.zeros(0, "<i4")]), len(found)))
            yield pa.array(np.concatenate([*out, []]), pa.float64())
        words.known = {}  # Python workers live on

    return F.arrow_udf(work, "double")


def score_toxicity(docs: DataFrame, model: TermPairs) -> DataFrame:
    """Score every text: doc_id, held_out, score and predicted (1 from a score of 0.7).

    Only the text is an input. A null or empty text gets the score of a document
    without any known term. Repeated rows are scored each.
    """
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score_column(model)("text").alias("score")
                       ).select("*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def score_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
