"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

1. Each source gets a target word count proportional to its weight, capped by an epoch limit.
2. Its documents are concatenated in seeded order, once per epoch, and split into equal-size blocks.
3. A source's k-th block has the quotient target / (2k - 1), and the highest quotients are selected.
   Shards are filled in quotient order, so every prefix of the shards is also apportioned exactly.
4. Each shard's per-source quota is filled by seeded sampling of blocks without replacement.

Planning never shuffles document text, and no step collects a source's documents into a single
partition. The sources table (one row per source) does pass through a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
)

from tallyhouse.functions import named
from tallyhouse.llm.texts import WHITESPACE_PATTERN, WORD
from tallyhouse.operators.ordering import add_global_row_number
from tallyhouse.operators.skew import repeat_rows_with_index, join_skewed
from tallyhouse.sources.scratch import snapshot

BLOCK_WORDS = 1024
MIN_BLOCKS = 1 << 14
SHARD_BLOCKS = 4096
# Adjacent blocks totalling about this many words are sampled together, so few documents are split.
STRETCH_WORDS = 1 << 16

DOCUMENT_KEY = ["doc_id", "source", "text_hash"]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a training mix. All sizes and offsets are in words.

    `sources`: each `source` with its `source_size`, `weight` and `target`.
    `quotas`: the number of `blocks` allocated per `shard` and `source`.
    `pieces`: the `start` and `length` of each selected document span, with its `epoch` and `shard`.
    `documents`: each input row's `size` and number of words `taken`, including repeats.
    """

    sources: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame
    block_words: int
    has_repeated_rows: bool


def cycle_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _document_key_columns() -> list[Column]:
    return named(
        doc_id="CAST(doc_id AS long)",
        source="CAST(source AS string)",
        text_hash="xxhash64(text)",
    )


def _join_without_broadcast(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join with a sort-merge hint to prevent a broadcast.

    Blocks derive from the tiny sources table, so Spark would underestimate their size.
    """
    return join_skewed(df, lookup_df.hint("merge"), on, how, nulls_match=True)


def _add_running_total(
    df: DataFrame, amount: str, order: list[str], row_count: int, phase_expr: str = "0"
) -> DataFrame:
    """Add `before`, the exclusive running total of `amount` per source by phase, `lot` and `order`.

    The leading bits of the random key `lot` range-partition each source into cells. One window
    runs within each cell and another over the cell totals, so each handles about sqrt(n) rows.
    """
    prefix_bits = row_count.bit_length() // 2 + 1
    cell_keys = ["source", "_phase", "_cell"]
    with_cell_df = df.select(
        "*",
        *named(
            _amount=amount,
            _phase=phase_expr,
            _cell=f"shiftright(lot, {64 - prefix_bits})",
        ),
    )

    def exclusive_sum(partition_cols: list[str], order_cols: list[str]) -> Column:
        window = (
            Window.partitionBy(partition_cols)
            .orderBy(order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_amount").over(window) - col("_amount")

    cell_totals_df = with_cell_df.groupBy(cell_keys).agg(*named(_amount="sum(_amount)"))
    cell_offsets_df = cell_totals_df.select(
        *cell_keys, exclusive_sum(cell_keys[:1], cell_keys[1:]).alias("_start")
    )
    local_offsets_df = with_cell_df.withColumn(
        "_inside", exclusive_sum(cell_keys, ["lot", *order])
    )
    joined_df = _join_without_broadcast(local_offsets_df, cell_offsets_df, cell_keys)
    return joined_df.select(*df.columns, *named(before="_start + _inside"))


def _compute_source_targets(
    sizes_df: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any shortfall to the other sources.

    Sources are exhausted in order of supply per unit of weight. Each source's `rate` (words per
    unit of weight) assumes that only the preceding sources are exhausted. This never
    overestimates the true rate and is exact for one source, so the maximum is used.
    """
    window_prefix = "ORDER BY try_divide(supply, weight), source ROWS BETWEEN UNBOUNDED PRECEDING AND"
    prior_supply = f"coalesce(sum(supply) OVER ({window_prefix} 1 PRECEDING), 0)"
    remaining_weight = f"sum(weight) OVER () - coalesce(sum(weight) OVER ({window_prefix} 1 PRECEDING), 0)"
    return (
        sizes_df.groupBy("source")
        .agg(*named(source_size="sum(size * copies)"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .select("*", *named(supply=f"if(weight > 0, {max_epochs} * source_size, 0)"))
        .select(
            "*",
            *named(
                rate=f"try_divide({budget!r}D - {prior_supply}, {remaining_weight})"
            ),
        )
        .select("*", *named(target="least(supply, weight * max(rate) OVER ())"))
        .drop("rate")
    )


def _allocate_quotas(
    blocks: DataFrame, total_blocks: int, shard_blocks: int
) -> DataFrame:
    """Apportion `total_blocks` by shard and source, with each source's count in earlier shards."""
    priorities_df = blocks.select(
        "source", "block", *named(priority="-target / (2 * block + 1)")
    )
    return (
        add_global_row_number(priorities_df, ["priority", "source"], "seat")
        .filter(f"seat <= {total_blocks}")
        .groupBy(*named(shard=f"(seat - 1) div {shard_blocks}"), "source")
        .agg(*named(blocks="count(*)", earlier_blocks="min(block)"))
    )


def _select_blocks(
    blocks: DataFrame, quotas: DataFrame, block_words: int, block_count: int, seed: int
) -> DataFrame:
    """Sample blocks and assign each a `shard`, exhausting one epoch before starting the next."""
    blocks_per_group = math.ceil(STRETCH_WORDS / block_words)
    words_per_group = blocks_per_group * block_words
    group_start = f"(block div {blocks_per_group}) * {words_per_group}"
    phase_expr = f"{group_start} div source_size + ({group_start} + {words_per_group - 1}) div source_size"
    keyed_df = blocks.select(
        "*", *named(lot=f"xxhash64({seed}, source, block div {blocks_per_group})")
    )
    ranked_df = _add_running_total(keyed_df, "1L", ["block"], block_count, phase_expr)
    slot_expr = "explode(sequence(earlier_blocks, earlier_blocks + blocks - 1))"
    slots_df = quotas.select("shard", "source", *named(before=slot_expr))
    return _join_without_broadcast(ranked_df, slots_df, ["source", "before"]).select(
        "source", "block", "shard"
    )


def _split_at_block_boundaries(
    offsets_df: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Split each row into one span per block and epoch. A text with no words has one empty span."""
    last_block = f"(at + greatest(size, 1) - 1) div {block_words}"
    return (
        repeat_rows_with_index(offsets_df, "copies", "copy")
        .select("*", *named(epoch=f"explode(sequence(0, {max_epochs - 1}))"))
        .select("*", *named(at="epoch * source_size + before + copy * size"))
        .select(
            "*", *named(block=f"explode(sequence(at div {block_words}, {last_block}))")
        )
        .select("*", *named(start=f"greatest(block * {block_words} - at, 0)"))
        .select(
            "*", *named(length=f"least((block + 1) * {block_words} - at, size) - start")
        )
    )


def plan_mix(
    docs_df: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 1,
    block_words: int | None = None,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count, using each word at most `max_epochs` times.

    `weight` is an expression over `source` and `source_size`; sources with a null or non-positive
    weight are excluded. `block_words` defaults to BLOCK_WORDS, reduced if the mix would otherwise
    have fewer than MIN_BLOCKS blocks and only roughly meet its targets.

    A null source is treated as its own source, and a null text has no words. Rows with a null or
    duplicate id are included; identical rows are distinguished by `copy`. Tied quotients go to the
    source that sorts first. The result is deterministic given the rows and the `seed`.
    """
    word_count = regexp_count(col("text").cast("string"), lit(WORD))
    sized_df = docs_df.select(
        *_document_key_columns(),
        coalesce(word_count, lit(0)).cast("long").alias("size"),
    )
    sizes = snapshot(
        sized_df.groupBy(sized_df.columns).agg(*named(copies="count(*)")),
        {
            "words": "coalesce(sum(size * copies), 0)",
            "repeated": "count_if(copies > 1)",
        },
    )
    sources = snapshot(
        _compute_source_targets(
            sizes.rows, weight, float(share * sizes.figures["words"]), max_epochs
        ),
        {"target": "coalesce(sum(target), 0)", "supply": "coalesce(sum(supply), 0)"},
    )
    target_words = sources.figures["target"]
    block_words = block_words or max(
        1, min(BLOCK_WORDS, int(target_words // MIN_BLOCKS))
    )

    blocks_df = repeat_rows_with_index(
        sources.rows, f"((supply + {block_words - 1}) div {block_words})", "block"
    )
    quotas_df = _allocate_quotas(
        blocks_df, round(target_words / block_words), shard_blocks
    )
    block_count = sources.figures["supply"] // block_words
    selected_df = _select_blocks(blocks_df, quotas_df, block_words, block_count, seed)

    keyed_df = sizes.rows.select(
        "*", *named(lot=f"xxhash64({seed}, doc_id, text_hash)")
    )
    offsets_df = _add_running_total(
        keyed_df, "size * copies", ["doc_id", "text_hash"], sizes.row_count
    )
    with_sources_df = join_skewed(
        offsets_df, sources.rows, ["source"], "inner", nulls_match=True
    )
    spans_df = _split_at_block_boundaries(with_sources_df, block_words, max_epochs)
    spans_df = _join_without_broadcast(
        spans_df, selected_df, ["source", "block"], "left"
    )
    is_selected = "shard IS NOT NULL AND length > 0"
    by_document = spans_df.groupBy(
        *DOCUMENT_KEY, "copy", "size", "source_size", "target"
    )
    return MixPlan(
        sources=sources.rows.drop("supply"),
        quotas=quotas_df.drop("earlier_blocks"),
        pieces=spans_df.filter(is_selected).select(
            *DOCUMENT_KEY, "copy", "epoch", "shard", "start", "length"
        ),
        documents=by_document.agg(*named(taken=f"sum(if({is_selected}, length, 0))")),
        block_words=block_words,
        has_repeated_rows=sizes.figures["repeated"] > 0,
    )


def apply_mix(docs_df: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `docs_df` once per epoch in which `plan` selects any of its words.

    Fully selected texts are unchanged; the rest are trimmed to the selected words. When rows share
    the same id, source and text, the remaining columns all come from one of those rows.
    """
    spans_df = plan.pieces.groupBy(*DOCUMENT_KEY, "copy", "epoch").agg(
        *named(
            taken="sum(length)", spans="sort_array(collect_list(struct(start, length)))"
        )
    )
    keyed_df = docs_df.select(
        *_document_key_columns(), *named(text="CAST(text AS string)", row="struct(*)")
    )
    if plan.has_repeated_rows:
        keyed_df = keyed_df.dropDuplicates(DOCUMENT_KEY)
    words = regexp_extract_all("text", lit(f"{WORD}{WHITESPACE_PATTERN}*"), 0)
    slices_expr = "transform(spans, span -> slice(words, span.start + 1, span.length))"
    text_expr = f"if(taken = size(words), text, array_join(flatten({slices_expr}), ''))"
    aliases = [f"c{i}" for i in range(len(docs_df.columns))]
    output_cols = [
        "cut" if name.lower() == "text" else alias
        for alias, name in zip(aliases, docs_df.columns)
    ]
    return (
        join_skewed(keyed_df, spans_df, DOCUMENT_KEY, "inner", nulls_match=True)
        .withColumn("words", words)
        .selectExpr(text_expr, "row.*")
        .toDF("cut", *aliases)
        .select(output_cols)
        .toDF(*docs_df.columns)
    )
