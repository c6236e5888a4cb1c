"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and works on all that the one
before it kept; its result is written to the shared folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm import line_quality, line_runs, packing, secrets, simhash
from deliverylens.sources.tables import materialise, read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Documents whose text changed, with their length brought up to date."""
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with enough content lines stay."""
    field = line_quality.fit_line_field(docs, read_table(spark, folder, "labels"))
    return line_quality.keep_good_documents(docs, field)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that occurred earlier go, and so do documents that consist of nothing else."""
    cut = line_runs.delete_repeated_runs(docs)
    left = cut.where("deleted_lines = 0 or text rlike '[^ \\\\n]'")
    return _measured(left.select(*docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.keep_one_per_group(docs)


def secret_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets are replaced by a mark."""
    return _measured(secrets.redact_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training, one row per piece, with the ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("secret scans", secret_removal),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs, _ = materialise(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
