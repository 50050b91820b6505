"""Normalises an input DataFrame of documents to the schema that the operators expect."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, collect_list, make_valid_utf8, struct
from pyspark.sql.types import StructType

from tallyhouse.functions import named
from tallyhouse.llm.tasks import CHUNK_BYTES, Columns, map_chunks
from tallyhouse.operators.skew import join_skewed

CORPUS_COLUMNS = ["doc_id", "text", "others"]
KEY_COLUMNS = ["id", "tie"]
SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"


class Corpus:
    """Documents with their passthrough columns packed into one struct to avoid name collisions."""

    def __init__(self, docs: DataFrame) -> None:
        self.spark = docs.sparkSession
        self._names = {f"c{index}": name for index, name in enumerate(docs.columns)}
        fields = {name.lower(): field for field, name in self._names.items()}
        if not {"doc_id", "text"} <= fields.keys():
            raise ValueError(
                f"documents need a doc_id and a text, but have {docs.columns}"
            )
        self._text = fields["text"]
        self.rows = docs.toDF(*self._names).select(
            col(fields["doc_id"]).cast("long").alias("doc_id"),
            make_valid_utf8(col(self._text).cast("string")).alias("text"),
            struct(*(field for field in self._names if field != self._text)).alias(
                "others"
            ),
        )

    @cached_property
    def _figures(self) -> Row:
        size_expr = "coalesce(sum(octet_length(text)), 0)"
        unique_expr = "count(DISTINCT doc_id) = count(*)"
        return self.rows.select(
            *named(n_bytes=size_expr, has_unique_ids=unique_expr)
        ).first()

    @property
    def n_bytes(self) -> int:
        """The total size of all texts in bytes."""
        return self._figures.n_bytes

    @property
    def has_unique_ids(self) -> bool:
        """Whether every `doc_id` is non-null and unique."""
        return self._figures.has_unique_ids

    @cached_property
    def keyed(self) -> DataFrame:
        """The rows with non-null KEY_COLUMNS; only rows with the same id and text share a key."""
        tiebreaker = "0L" if self.has_unique_ids else "xxhash64(doc_id IS NULL, text)"
        return self.rows.select("*", *named(id="coalesce(doc_id, 0)", tie=tiebreaker))

    def in_groups(self, group_bytes: int, seed: int = 0) -> tuple[DataFrame, int]:
        """Hash the rows into groups of about `group_bytes` of text each.

        Returns the rows with a `group` column, and the number of groups.
        """
        num_groups = max(1, math.ceil(self.n_bytes / group_bytes))
        df, id_expr = self.rows, "doc_id"
        if not self.has_unique_ids:
            # Distinguish duplicate rows by position; sorting keeps it stable across task retries.
            df = self.keyed.sortWithinPartitions(KEY_COLUMNS)
            id_expr = "monotonically_increasing_id()"
        group_expr = f"pmod(xxhash64({seed}, {id_expr}), {num_groups})"
        return df.select(*CORPUS_COLUMNS, *named(group=group_expr)), num_groups

    def restore(self, df: DataFrame, added_columns: list[str]) -> DataFrame:
        """Restore the original input columns of `df`, followed by `added_columns`."""
        original_columns = [
            col("text" if field == self._text else f"others.{field}").alias(name)
            for field, name in self._names.items()
            if name.lower() not in added_columns
        ]
        return df.select(*original_columns, *added_columns)

    def widened(self, schema: str) -> StructType:
        """Return the corpus schema extended with the new fields in the DDL string `schema`."""
        added_fields = [
            field
            for field in StructType.fromDDL(schema)
            if field.name not in CORPUS_COLUMNS
        ]
        return StructType([*self.rows.schema, *added_fields])

    def annotate(
        self,
        compute_columns: Callable[[pa.RecordBatch], Columns],
        schema: str,
        *,
        findings: DataFrame | None = None,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> DataFrame:
        """Return the input rows with the columns from `compute_columns`, which may replace `text`.

        `findings` is joined on KEY_COLUMNS to provide extra input columns for `compute_columns`.
        It must have at most one row per key.
        """
        df = (
            self.rows
            if findings is None
            else join_skewed(self.keyed, findings, KEY_COLUMNS)
        )
        output_schema = self.widened(schema)

        def annotate_chunk(chunk: pa.RecordBatch) -> Columns:
            return {
                **{name: chunk[name] for name in CORPUS_COLUMNS},
                **compute_columns(chunk),
            }

        annotated_df = map_chunks(df, annotate_chunk, output_schema, chunk_bytes)
        return self.restore(annotated_df, output_schema.names[len(CORPUS_COLUMNS) :])


def join_collected_items(
    texts_df: DataFrame, items_df: DataFrame, list_column: str
) -> DataFrame:
    """Inner-join keyed texts to their items, collected into a list so each text is shuffled once."""
    item_struct = struct(
        *(column for column in items_df.columns if column not in KEY_COLUMNS)
    )
    collected_df = items_df.groupBy(KEY_COLUMNS).agg(
        collect_list(item_struct).alias(list_column)
    )
    return join_skewed(
        texts_df.select(*KEY_COLUMNS, "text"),
        collected_df,
        KEY_COLUMNS,
        "inner",
        nulls_match=True,
    )
