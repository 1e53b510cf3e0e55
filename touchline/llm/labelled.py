"""A bounded sample of labelled texts to fit a classifier to."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, longest: int = 50_000) -> pd.DataFrame:
    """Texts of at most ``rows`` labelled documents of each class (0 and 1): doc_id, text, label.

    The documents are chosen by a hash of their doc_id, so the choice does not depend on the order
    or partitions of the tables.  Blank texts and those of more than ``longest`` characters are left
    out.  Only the chosen ids, at most twice ``rows``, are broadcast.
    """
    order = F.xxhash64("_id"), F.col("_id")
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).where("_id is not null")
    chosen = known.where("label = 0").orderBy(*order).limit(rows).unionByName(known.where("label = 1").orderBy(*order).limit(rows))
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, longest))
    found = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    return found.select("doc_id", "text", "label").toPandas().sort_values(
        "doc_id", key=lambda ids: ids * 2654435761 % 1_000_003, kind="stable", ignore_index=True)
