"""Queries that run each operator on a directory of Parquet tables and hash any large outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, lit, regexp_extract_all, sha2

from tallyhouse.functions import named
from tallyhouse.llm.block_dedup import remove_repeated_passages
from tallyhouse.llm.language_model import score_documents, train_language_model
from tallyhouse.llm.line_quality import score_quality, train_line_model
from tallyhouse.llm.mixing import MixPlan, cycle_weights, plan_mix
from tallyhouse.llm.near_dedup import find_near_duplicate_classes
from tallyhouse.llm.neighbours import build_index, search_index
from tallyhouse.llm.packing import pack_sequences
from tallyhouse.llm.repetition import evaluate_repetition
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.texts import WORD
from tallyhouse.llm.token_files import read_tokens, write_tokens
from tallyhouse.llm.tokenizer import ID_DTYPE, Tokenizer
from tallyhouse.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _holdout_condition(num_folds: int) -> str:
    """Return a SQL predicate that selects the one fold of `num_folds` held out from training."""
    return f"(crc32(CAST(doc_id AS string)) % {num_folds} <=> 1)"


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, cycling weights 5, 2 and 1, capped at two epochs."""
    return plan_mix(docs, cycle_weights(5, 2, 1), share=1.5, max_epochs=2)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Return each piece's byte-level BPE `ids` and position in the packed 1,024-token sequences."""
    sequences = pack_sequences(
        docs, Tokenizer.load("byte_bpe_50k.json", end_id=0), 1024
    )
    itemsize = ID_DTYPE.itemsize
    ids = named(ids=f"substring(tokens, {itemsize} * offset + 1, {itemsize} * length)")
    pieces = sequences.selectExpr("sequence_id", "tokens", "inline(pieces)").select(
        "*", *ids
    )
    checksum = named(ids_crc32="crc32(ids)")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        *checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def unrepeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document and summarize the remaining text."""
    kept_words = regexp_extract_all(coalesce("text", lit("")), lit(WORD), 0)
    digest = sha2(array_join(kept_words, " "), 256).alias("kept_sha256")
    deduped_df = remove_repeated_passages(_read_texts(spark, sf_dir), min_words=50)
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def unrepeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 200-byte substrings duplicated anywhere in the corpus and summarize the remainder."""
    summary_cols = named(
        n_removed="n_bytes - length(kept)",
        n_spans="CAST(size(removed_spans) AS long)",
        kept_sha256="sha2(kept, 256)",
    )
    deduped_df = remove_repeated_bytes(_read_texts(spark, sf_dir), min_bytes=200)
    return deduped_df.select("doc_id", "n_bytes", *summary_cols)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its smallest doc_id."""
    return find_near_duplicate_classes(_read_texts(spark, sf_dir)).select(
        "doc_id", "class_id"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose ID is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = _read_texts(spark, sf_dir)
    held_out = _holdout_condition(3)
    model = train_line_model(
        docs, read_table(spark, sf_dir, "labels").filter(f"NOT {held_out}")
    )
    return score_quality(docs, model).select(
        "doc_id",
        *named(held_out=held_out),
        "score",
        *named(predicted="CAST(score >= 0.5 AS int)"),
    )


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a fifth of the corpus from training."""
    docs = _read_texts(spark, sf_dir)
    held_out = _holdout_condition(5)
    model = train_language_model(docs.filter(f"NOT {held_out}"))
    train_tokens = named(train_tokens=f"{model.smoothing.n_tokens}L")
    return score_documents(docs, model).select(
        "doc_id",
        *named(held_out=held_out),
        *("n_tokens", "n_known", *train_tokens, "base_score", "score"),
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, read them back and summarize each document."""
    path = new_scratch_path(spark, "tokens")
    write_tokens(
        _read_texts(spark, sf_dir), path, Tokenizer.load("word_bpe_49k.json", end_id=2)
    )
    tokens_df = read_tokens(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", *named(ids_crc32="crc32(tokens)")
    )


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return evaluate_repetition(_read_texts(spark, sf_dir)).drop("text", "repeat_spans")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return one row per document piece."""
    return training_pieces(_read_texts(spark, sf_dir)).drop("ids")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    documents = training_mix(read_table(spark, sf_dir, "documents")).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
