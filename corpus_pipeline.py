"""Prepare a text corpus for training a language model, stage by stage.

``STAGES`` lists (name, function) pairs.  A function takes the session, the documents that the stage
before it kept, and the folder of the tables, and returns a DataFrame.  ``run`` writes every result as
Parquet to the cluster's shared folder and reads it again for the next stage, so a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import jobs
from touchline.sources.catalog import checkpoint_root

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("boilerplate lines", jobs.drop_boilerplate_lines),
    ("near duplicates", jobs.drop_copies),
    ("benchmark decontamination", jobs.drop_contaminated),
    ("token ids", jobs.encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return what the last one made."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
