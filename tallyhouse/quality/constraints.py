"""Count constraint violations in the raw tables before loading."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions import named
from tallyhouse.loads.feeds import Feed
from tallyhouse.loads.screening import (
    build_validation_rules,
    validate_rows,
    raw_column_name,
)
from tallyhouse.operators.merge import union_all
from tallyhouse.schemas import TableSpec

# Validation rules that correspond to database column constraints.
DECLARED_RULES = ("not_null", "date", "length")


def violations(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows of a feed that violate each rule. A row may violate several rules.

    The 'key' rule counts every row whose raw, unparsed key is duplicated within the same
    delivery.
    """
    validated_df = validate_rows(raw_df, feed)
    count_exprs = ", ".join(
        f"struct('{rule.column}', '{rule.name}', count_if({rule.broken}))"
        for rule in build_validation_rules(feed)
        if rule.name in DECLARED_RULES
    )
    violations_df = validated_df.selectExpr(
        f"inline(array({count_exprs})) AS (column_name, rule_name, violations)"
    )
    if key_cols := [raw_column_name(name) for name in feed.key]:
        duplicate_keys_df = (
            validated_df.dropna(subset=key_cols)
            .groupBy("load_date", *key_cols)
            .count()
            .filter("count > 1")
        )
        violations_df = violations_df.unionByName(
            duplicate_keys_df.agg(
                *named(column_name="'*'", rule_name="'key'", violations="sum(count)")
            )
        )
    return violations_df.filter("violations > 0").selectExpr(
        f"'{feed.name}' AS table_name", "*"
    )


class ForeignKey(NamedTuple):
    """A foreign key constraint from `table.column` to `target_table.target_column`."""

    table: TableSpec
    column: str
    target_table: TableSpec
    target_column: str


FOREIGN_KEYS = (
    ForeignKey(schemas.POSTINGS, "debet_account_rk", schemas.ACCOUNTS, "account_rk"),
    ForeignKey(schemas.POSTINGS, "credit_account_rk", schemas.ACCOUNTS, "account_rk"),
    ForeignKey(schemas.BALANCES, "account_rk", schemas.ACCOUNTS, "account_rk"),
    ForeignKey(schemas.DEALS, "client_rk", schemas.CLIENTS, "client_rk"),
    ForeignKey(schemas.DEALS, "product_rk", schemas.PRODUCTS, "product_rk"),
    ForeignKey(schemas.HOLIDAYS, "deal_rk", schemas.DEALS, "deal_rk"),
    ForeignKey(schemas.DAILY_SUMS, "account_rk", schemas.BRANCH_ACCOUNTS, "account_rk"),
)


def find_orphan_keys(
    read_table: Callable[[TableSpec], DataFrame],
    foreign_keys: tuple[ForeignKey, ...] = FOREIGN_KEYS,
) -> DataFrame:
    """Return each non-null foreign key value missing from its target table, with its row count.

    Both sides are reduced to distinct values before the anti-join, so hot keys cause no skew.
    """

    def select_key_values(foreign_key: ForeignKey) -> DataFrame:
        return read_table(foreign_key.table).select(
            *named(
                table_name=f"'{foreign_key.table.name}'",
                column_name=f"'{foreign_key.column}'",
            ),
            *named(missing_rk=foreign_key.column),
        )

    keys_by_target = defaultdict(list)
    for foreign_key in foreign_keys:
        keys_by_target[foreign_key.target_table, foreign_key.target_column].append(
            foreign_key
        )

    orphan_dfs = []
    for (target_table, target_column), referencing_keys in keys_by_target.items():
        key_counts_df = (
            union_all(map(select_key_values, referencing_keys))
            .filter("missing_rk IS NOT NULL")
            .groupBy("table_name", "column_name", "missing_rk")
            .agg(*named(row_count="count(*)"))
        )
        target_keys_df = (
            read_table(target_table).select(*named(missing_rk=target_column)).distinct()
        )
        orphan_dfs.append(key_counts_df.join(target_keys_df, "missing_rk", "left_anti"))
    return union_all(orphan_dfs).select(
        "table_name", "column_name", "missing_rk", "row_count"
    )
