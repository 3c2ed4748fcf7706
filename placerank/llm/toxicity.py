"""Predict toxicity categories with a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.llm.contamination import LOWER, PARTING
from placerank.llm.rolling import find_words, pieces, text_bytes, word_hashes

#: Terms are told apart by hash, this many at most.
TERMS = 1 << 18
#: How strongly the weights of terms that say nothing about a category are drawn to 0.
PENALTY = 5.0


def terms_of(texts: pa.Array) -> list[np.ndarray]:
    """The numbers of each text's distinct terms: lower-case words, signs, and whether a word follows itself."""
    found = []
    for piece in pieces(pa.table({"text": texts})):
        data, bounds = text_bytes(piece.column("text"))
        data = LOWER[data]
        starts, ends, first = find_words(data, bounds, PARTING)
        words = word_hashes(data, starts, ends)
        for a, b, c, d in zip(first[:-1], first[1:], bounds[:-1], bounds[1:]):
            own, signs = words[a:b], np.flatnonzero(np.bincount(data[c:d], minlength=256)[:128])
            again = [255] if (own[1:] == own[:-1]).any() else []
            found.append(np.unique(np.concatenate([own % np.uint64(TERMS - 256) + np.uint64(256), signs.astype(np.uint64), np.array(again, np.uint64)])).astype(np.int32))
    return found


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sums of consecutive values between bounds; 0 where there are none."""
    sums, filled = np.zeros(len(bounds) - 1), bounds[1:] > bounds[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


class Inputs:
    """What a model learns from: a constant, the probabilities of earlier categories, and all terms of the texts.

    ``known`` holds the terms that occur.  Their cells are kept twice, by text and by
    term, so that either sum runs over neighbours.
    """

    def __init__(self, terms: list[np.ndarray], earlier: np.ndarray):
        self.dense = np.hstack([np.ones((len(terms), 1)), earlier])
        sizes = [len(t) for t in terms]
        self.known, self.columns, counts = np.unique(np.concatenate([np.zeros(0, np.int32), *terms]), return_inverse=True, return_counts=True)
        self.rows = np.repeat(np.arange(len(terms)), sizes)[np.argsort(self.columns, kind="stable")].astype(np.int32)
        self.columns = self.columns.astype(np.int32)
        self.texts, self.ends = np.cumsum([0, *sizes]), np.cumsum([0, *counts])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each text's inputs; the weights of the terms come last."""
        at = self.dense.shape[1]
        return self.dense @ weights[:at] + segment_sums(weights[at:][self.columns], self.texts)

    def by_term(self, values: np.ndarray) -> np.ndarray:
        """The sum of the values of the texts that hold each term."""
        return segment_sums(values[self.rows], self.ends)

    def back(self, values: np.ndarray) -> np.ndarray:
        """The sum of the texts' values for each input."""
        return np.concatenate([self.dense.T @ values, self.by_term(values)])


class Model:
    """Ridge logistic regression over all hashed terms and the probabilities of earlier categories.

    The more unevenly a term is spread over the two classes, the more freely it may weigh:
    else thousands of chance words would hide the few telling ones.
    """

    def __init__(self, terms: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray):
        inputs, share = Inputs(terms, earlier), labels.mean() if len(labels) else 0.0
        with_term, positive = inputs.by_term(np.ones(len(terms))), inputs.by_term(labels)
        surprise = (positive - with_term * share) ** 2 / (with_term * share * (1 - share) + 1)
        penalty = np.concatenate([[1e-3], np.full(earlier.shape[1], 0.5), PENALTY / (surprise + 0.1)])
        weights = np.zeros(len(penalty))
        for _ in range(25):
            p = chance(inputs.sums(weights))
            spread = p * (1 - p)
            diagonal = np.concatenate([(inputs.dense**2).T @ spread, inputs.by_term(spread)]) + penalty
            step = solve(lambda v: inputs.back(spread * inputs.sums(v)) + penalty * v, diagonal, inputs.back(labels - p) - penalty * weights)
            weights += step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
            if np.abs(step).max() < 0.02:
                break
        at = inputs.dense.shape[1]
        self.dense, self.terms = weights[:at], np.zeros(TERMS)
        self.terms[inputs.known] = weights[at:]

    @classmethod
    def of(cls, dense: np.ndarray, terms: np.ndarray) -> Model:
        """The model with these weights."""
        model = cls.__new__(cls)
        model.dense, model.terms = dense, terms
        return model

    def predict(self, terms: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        found = segment_sums(self.terms[np.concatenate([np.zeros(0, np.int32), *terms])], np.cumsum([0, *map(len, terms)]))
        return chance(self.dense[0] + earlier @ self.dense[1:] + found)


def chance(sums: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def solve(product: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The vector that ``product``, by a positive matrix of this diagonal, takes to ``wanted``; by conjugate gradients."""
    found, rest = np.zeros(len(wanted)), wanted.copy()
    way = rest / diagonal
    size = rest @ way
    enough = 1e-2 * size
    while size > enough:
        ahead = product(way)
        length = size / (way @ ahead)
        found += length * way
        rest = rest - length * ahead
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        way = scaled + size / before * way
    return found


def train_chain(spark: SparkSession, terms: list[np.ndarray], labels: np.ndarray, folds: int = 5) -> list[Model]:
    """One model per column of ``labels``, each given the probabilities of the columns before it.

    It learns from out-of-fold probabilities: each row's come from a model that did not
    see the row, so they are as uncertain as those of new texts.  The models of a category
    are fitted side by side, one in each task.
    """
    models, earlier, fold = [], np.zeros((len(terms), 0)), np.arange(len(terms)) % folds
    for category in labels.T:
        def fit(batches: Iterator[pa.RecordBatch], category=category, earlier=earlier) -> Iterator[pa.RecordBatch]:
            for number in (n for batch in batches for n in batch.column("id").to_pylist()):
                # The last one sees all rows and is the category's own model.
                seen, rest = np.flatnonzero(fold != number), np.flatnonzero(fold == number)
                own = Model([terms[i] for i in seen], earlier[seen], category[seen])
                held_out = own.predict([terms[i] for i in rest], earlier[rest])
                weights = own.dense, own.terms if number == folds else np.zeros(0)
                yield pa.record_batch({"id": pa.array([number]), "held_out": pa.array([held_out]), "dense": pa.array([weights[0]]), "terms": pa.array([weights[1]])})

        fitted = spark.range(0, folds + 1, numPartitions=folds + 1).mapInArrow(
            fit, "id long, held_out array<double>, dense array<double>, terms array<double>").toArrow().sort_by("id")
        held_out = np.zeros(len(terms))
        for number in range(folds):
            held_out[fold == number] = fitted["held_out"][number].values.to_numpy()
        models.append(Model.of(fitted["dense"][folds].values.to_numpy(), fitted["terms"][folds].values.to_numpy()))
        earlier = np.hstack([earlier, held_out[:, None]])
    return models


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], most_labelled: int = 10_000, threshold: float = 0.5) -> DataFrame:
    """Probability of each category for every document, the categories predicted in the given order.

    ``docs`` needs doc_id and text, ``labels`` doc_id and a 0/1 column per category; other
    columns are ignored.  The models learn from a seeded sample of at most
    ``most_labelled`` labelled documents; rows with a null label or id are left out.
    Without any label all probabilities are 0.5.  Null texts have no words.

    Returns one row per input row: doc_id, p_<category> for each, and ``flagged``, whether
    the last category's probability is ``threshold`` or more.
    """
    known = labels.select("doc_id", *(F.col(c).cast("double").alias(c) for c in categories)).dropna()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pa.array(terms_of(batch.column("text")), pa.list_(pa.int32()))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "terms": terms, "labels": batch.column("labels")})

    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", F.array(*categories).alias("labels")) \
        .mapInArrow(list_terms, "doc_id long, terms array<int>, labels array<double>").toArrow().sort_by("doc_id")
    terms = [np.array(t, np.int32) for t in sample["terms"].to_pylist()]
    models = train_chain(docs.sparkSession, terms, np.array(sample["labels"].to_pylist(), float).reshape(len(terms), len(categories)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, scores = terms_of(batch.column("text")), np.zeros((batch.num_rows, 0))
            for model in models:
                scores = np.hstack([scores, model.predict(own, scores)[:, None]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *map(pa.array, scores.T), pa.array(scores[:, -1] >= threshold)],
                                             names=["doc_id", *(f"p_{c}" for c in categories), "flagged"])

    columns = ", ".join(f"`p_{c}` double" for c in categories)
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id long, {columns}, flagged boolean")
