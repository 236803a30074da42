"""Document quality by pairwise ranking.

A Bradley-Terry model gives every document a strength, linear in a few measures
of its text, so that the logistic of two documents' difference is the
probability that the first is the better one. It is learned from preference
pairs (a good document against a bad one) by logistic loss on the difference of
their measures. The strength that cuts off the share of bad documents seen in
the labels becomes the threshold. All labelled documents take part in both.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.linear import sigmoid
from ledgermatch.operators.ranking import with_position
from ledgermatch.session import ship_package
from ledgermatch.sources.scratch import materialize

MEASURES = ("shouting", "symbols", "digits", "stuttering", "repetition", "repeated_lines", "shortness", "long_words")
_UPPER, _DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
_SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~!?"
#: Scores from here on predict a good document.
PREDICTED_FROM = 0.7


def measure(text: bytes | None) -> list[float]:
    """The measures of a UTF-8 text, each between 0 and 1; null counts as empty."""
    words = text.split() if text else []
    if not words:
        return [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0]
    count, size = len(words), len(text)
    share = lambda marks: (size - len(text.translate(None, marks))) / size
    lines = text.split(b"\n")
    return [min(1.0, 2 * share(_UPPER)), min(1.0, 8 * share(_SYMBOLS)), share(_DIGITS),
            sum(map(eq, words, words[1:])) / count, (1 - len(set(words)) / count) ** 2,
            1 - len(set(lines)) / len(lines), 1 / (1 + count / 5), min(1.0, size / count / 40)]


@dataclass(frozen=True)
class Ranking:
    weights: np.ndarray
    threshold: float

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Between 0 and 1, ``PREDICTED_FROM`` at the threshold."""
        margin = np.log(PREDICTED_FROM / (1 - PREDICTED_FROM))
        return sigmoid(measures @ self.weights - self.threshold + margin)


def preference_pairs(rated: DataFrame, n_bad: int, n_good: int, partners: int) -> DataFrame:
    """The pairs to learn from: ``gap`` is the first document's measures less the
    second's, ``first_wins`` whether the first is the better one.

    Each document of the more frequent kind meets ``partners`` of the other kind,
    which are dealt out in turn, so that all of them meet equally many."""
    many, few = (1, 0) if n_good >= n_bad else (0, 1)
    placed = with_position(rated.where(F.col("good").isin(0, 1)), ["good"], [F.xxhash64("doc_id"), "doc_id", "measures"],
                           sort_result=False)
    turns = placed.where(F.col("good") == many).select(
        "position", F.col("measures").alias("mine"), F.explode(F.sequence(F.lit(0), F.lit(partners - 1))).alias("turn"))
    turns = turns.withColumn("position", ((F.col("position") - 1) * partners + F.col("turn")) % min(n_bad, n_good) + 1)
    # Every other pair is turned round, so that the first document does not always win.
    straight = F.col("turn") % 2 == 0
    return turns.join(placed.where(F.col("good") == few).select("position", "measures"), "position").select(
        F.zip_with("mine", "measures", lambda m, o: F.when(straight, m - o).otherwise(o - m)).alias("gap"),
        F.when(straight, float(many)).otherwise(float(few)).alias("first_wins"))


def fit_quality(docs: DataFrame, labels: DataFrame, partners: int = 8, label_col: str = "quality") -> Ranking:
    """Learn from all documents marked good (1) or bad (0). Texts are measured where
    they lie; only their measures, a few numbers each, are joined with the labels.
    With documents of one kind only, all are equally strong."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t) for t in texts], dtype=object)

    known = labels.dropna(subset=["doc_id", label_col]).groupBy("doc_id").agg(F.min(label_col).alias("good"))
    rated = materialize(docs.select("doc_id", measures(F.col("text").cast("binary")).alias("measures"))
                        .join(known, "doc_id"), "quality")
    n_bad, n_good = rated.agg(F.count_if(F.col("good") == 0), F.count_if(F.col("good") == 1)).first()
    if not n_bad or not n_good:
        return Ranking(np.zeros(len(MEASURES)), 0.0 if n_good or not n_bad else 1e-6)
    pairs = preference_pairs(rated, n_bad, n_good, partners)
    model = LogisticRegression(labelCol="first_wins", fitIntercept=False, standardization=False, regParam=1e-4).fit(
        pairs.select("first_wins", array_to_vector("gap").alias("features")))
    weights = model.coefficients.toArray()
    strength = sum(F.col("measures")[k] * float(w) for k, w in enumerate(weights))
    placed = with_position(rated.select("doc_id", strength.alias("strength")), [], ["strength", "doc_id"], sort_result=False)
    return Ranking(weights, placed.where(F.col("position").isin(n_bad, n_bad + 1)).agg(F.avg("strength")).first()[0])


def quality_score(ranking: Ranking, text: Column) -> Column:
    """The score of a text column; null and empty texts are scored too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ranking.score(np.array([measure(t) for t in texts]).reshape(-1, len(MEASURES))))

    return score(text.cast("binary"))


def score_quality(docs: DataFrame, ranking: Ranking, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``score`` and ``predicted`` (1 for a
    good document). Repeated rows stay; an empty table gives an empty result."""
    ship_package(docs.sparkSession)
    scored = docs.select(F.col(id_col), quality_score(ranking, F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICTED_FROM).cast("int"))
