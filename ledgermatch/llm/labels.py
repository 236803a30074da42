"""Bounded samples of labelled documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 53    # as fine as a double can tell shares apart


def sample_labels(labels: DataFrame, columns: Sequence[str], size: int) -> DataFrame:
    """About ``size`` of the rows that have a ``doc_id`` and all ``columns``, chosen
    by a hash of the id; all of them if there are fewer."""
    known = labels.dropna(subset=["doc_id", *columns])
    share = min(1.0, size / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < F.lit(share * _STEPS))
