"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all that the stage before
it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.llm import stages
from viewpulse.llm.tables import read_table, stage

STAGES = [
    ("quality rules", stages.keep_good_documents),
    ("near-duplicate documents", stages.keep_one_of_each_group),
    ("repeated passages", stages.cut_repeated_passages),
    ("source mixing", stages.mix_to_targets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, writing what each one returns."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
