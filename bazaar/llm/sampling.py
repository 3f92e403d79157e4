"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.ranking import first_rows


def sample_per_label(labelled: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """(id, label) of at most ``most`` rows of each label, chosen by a hash of the id; null ids and labels take no part.

    Reads only these two columns, so the whole table is considered."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    return first_rows(rows, "label", [F.xxhash64("id"), F.col("id")], most).drop("rank")


def texts_of(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(text, label) of a bounded sample; it is small enough to broadcast by its own bound."""
    return (docs.select(F.col(id_col).alias("of"), F.col(text_col).alias("text"))
            .join(F.broadcast(sample), F.col("of") == F.col("id")).select("text", "label"))
