"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last return the `documents` schema, recomputing `n_chars` wherever text may have been
shortened. See the operators' docstrings for how nulls and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.block_dedup import remove_repeated_passages
from tallyhouse.llm.mixing import apply_mix
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.queries import read_table, training_mix, training_pieces
from tallyhouse.llm.repetition import evaluate_repetition
from tallyhouse.llm.tasks import store

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.select(COLUMNS).withColumn("n_chars", length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or too repetitive, including null and empty texts."""
    return evaluate_repetition(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each cluster of near duplicates, keeping the row with the smallest id."""
    return drop_near_duplicates(docs.select(COLUMNS))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents this leaves empty."""
    deduped_df = remove_repeated_passages(docs.select(COLUMNS), min_words=50)
    return _recompute_n_chars(deduped_df.filter("n_removed = 0 OR n_removed < n_words"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch that samples it, so ids may no longer be unique."""
    docs = docs.select(COLUMNS)
    return _recompute_n_chars(apply_mix(docs, training_mix(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return each chunk with its position and token `ids`."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = store(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous_checkpoint:
            previous_checkpoint.discard()
    return docs
