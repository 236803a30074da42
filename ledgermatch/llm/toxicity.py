"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another. Each model sees the words of a
text and the probabilities of the categories before it. While the chain is
trained those probabilities are out-of-fold predictions, so that a later model
learns from probabilities as uncertain as those it will meet.

Words count by presence, together with their first letters, which keeps
inflected and newly coined forms of an abusive word recognisable.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.labels import sample_labels
from ledgermatch.llm.linear import SparseRows, fit_sparse, sigmoid
from ledgermatch.session import ship_package

#: Lengths in bytes of the word beginnings that count beside whole words.
STEMS = (4, 5)
_LETTERS = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_MARKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def features_of(text: bytes | None) -> list[set[bytes]]:
    """The distinct words of a text, and their beginnings of each length."""
    words = set(text.translate(_LETTERS).translate(_MARKS).split()) if text else set()
    return [words, *({w[:n] for w in words} for n in STEMS)]


class Chain:
    """The fitted models, applied to the words of a text. A model is a list of
    features (each the number of its kind and the bytes), their weights, and the
    weights of the earlier probabilities with the bias last."""

    def __init__(self, models: list[tuple]):
        self.dense = [dense for *_, dense in models]
        self.weights: list[dict[bytes, np.ndarray]] = [{} for _ in range(1 + len(STEMS))]
        for k, (features, weights, _) in enumerate(models):
            for (kind, part), weight in zip(features, weights):
                self.weights[kind].setdefault(part, np.zeros(len(models)))[k] = weight

    def __call__(self, text: bytes | None) -> list[float]:
        scores = np.zeros(len(self.dense))
        for weights, parts in zip(self.weights, features_of(text)):
            for part in sorted(weights.keys() & parts):
                scores += weights[part]
        found: list[float] = []
        for score, dense in zip(scores, self.dense):
            found.append(float(sigmoid(score + np.dot(dense, [*found, 1.0]))))
        return found


def unlearned(k: int) -> tuple:
    """Model number ``k`` of a chain, for a category without examples."""
    return [], np.zeros(0), np.append(np.zeros(k), -30.0)


def train_chain(texts: Sequence[bytes | None], labels: np.ndarray, folds: int = 3) -> list[tuple]:
    """One model per column of ``labels`` (0 or 1), in order."""
    numbers: dict[tuple[int, bytes], int] = {}     # one object per distinct feature, not per occurrence
    found = [np.fromiter((numbers.setdefault((kind, part), len(numbers))
                          for kind, parts in enumerate(features_of(t)) for part in parts), np.int32) for t in texts]
    counts = np.bincount(np.concatenate([np.zeros(0, np.int32), *found]), minlength=len(numbers))
    names = sorted(f for f, k in numbers.items() if counts[k] >= 3)
    place = np.full(len(numbers), -1)
    place[[numbers[f] for f in names]] = np.arange(len(names))
    rows = SparseRows([own[own >= 0] for own in (place[f] for f in found)], len(names))
    fold = np.arange(rows.count) % folds
    earlier, models = np.zeros((rows.count, 0)), []
    for k in range(labels.shape[1]):
        if len(np.unique(labels[:, k])) < 2:
            models.append((np.zeros(len(names)), unlearned(k)[2]))
            earlier = np.column_stack([earlier, np.zeros(rows.count)])
            continue
        models.append(fit_sparse(rows, earlier, labels[:, k]))
        if k + 1 < labels.shape[1]:
            held_out = np.zeros(rows.count)
            for f in range(folds):
                weights, dense = fit_sparse(rows.take(fold != f), earlier[fold != f], labels[fold != f, k])
                part = np.column_stack([earlier[fold == f], np.ones((fold == f).sum())])
                held_out[fold == f] = sigmoid(rows.take(fold == f).times(weights) + part @ dense)
            earlier = np.column_stack([earlier, held_out])
    return [([names[k] for k in np.flatnonzero(w)], w[w != 0], dense) for w, dense in models]


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = 12_000) -> list[tuple]:
    """Train on at most about ``sample`` labelled documents, chosen by a hash of
    their ids. One task fits all models; only their non-zero weights come back.

    A category that the labelled documents all have, or all lack, cannot be
    learned: its probability is practically 0 everywhere. So is that of every category if no
    document is labelled.
    """
    ship_package(docs.sparkSession)
    chosen = (sample_labels(labels, categories, sample)
              .groupBy("doc_id").agg(*(F.max(c).cast("int").alias(f"label_{k}") for k, c in enumerate(categories))))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
            .repartition(1).sortWithinPartitions("doc_id", F.xxhash64("text")))
    names = [f"label_{k}" for k in range(len(categories))]

    def fit(batches):
        data = pd.concat([*batches] or [pd.DataFrame(columns=["text", *names])])
        for k, (features, weights, dense) in enumerate(train_chain(data["text"].tolist(), data[names].to_numpy(int))):
            yield pd.DataFrame({"k": [k], "kinds": [[f[0] for f in features]], "parts": [[f[1] for f in features]],
                                "weights": [weights], "dense": [dense]})

    fitted = rows.mapInPandas(fit, "k int, kinds array<int>, parts array<binary>, weights array<float>, dense array<double>")
    models = [([*zip(r.kinds, map(bytes, r.parts))], np.array(r.weights), np.array(r.dense))
              for r in sorted(fitted.collect(), key=lambda r: r.k)]
    return models or [unlearned(k) for k in range(len(categories))]


def toxicity_of(text: Column, models: list[tuple], categories: Sequence[str]) -> Column:
    """A struct of one probability per category for a text column. Null and empty
    texts are scored as texts without words."""
    shared = SparkSession.active().sparkContext.broadcast(models)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in categories))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = Chain(shared.value)
        for texts in batches:
            yield pd.DataFrame([judge(t) for t in texts], columns=list(categories), dtype=float)

    return score(text.cast("binary"))


def score_toxicity(docs: DataFrame, models: list[tuple], categories: Sequence[str], threshold: float = 0.5,
                   text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, a struct of one probability per category, and
    ``is_toxic``: whether the last category, which is judged in the light of all
    others, reaches ``threshold``.

    Repeated rows are scored alike; an empty table stays empty. Columns of these
    two names are replaced.
    """
    ship_package(docs.sparkSession)
    scored = docs.withColumn("toxicity", toxicity_of(F.col(text_col), models, categories))
    return scored.withColumn("is_toxic", F.col("toxicity")[categories[-1]] >= threshold)


def without_toxic(docs: DataFrame, models: list[tuple], categories: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (with ``text``) that are not toxic, with their own columns only."""
    ship_package(docs.sparkSession)
    return docs.where(toxicity_of(F.col("text"), models, categories)[categories[-1]] < threshold)
