"""Graph analysis of accounts linked by postings and clients linked by loan agreements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.operators.graph import (
    connected_components,
    page_rank,
    compute_temporal_reachability,
)
from tallyhouse.operators.skew import join_skewed
from tallyhouse.sources.scratch import snapshot

DAMPING = 0.85
RANK_ITERATIONS = 20


def _build_payment_edges(postings: DataFrame) -> DataFrame:
    return postings.selectExpr(
        "debet_account_rk AS src", "credit_account_rk AS dst", "oper_date AS day"
    )


def find_transfer_groups(postings: DataFrame) -> DataFrame:
    """Assign each account to its connected component in the undirected payment graph."""
    return connected_components(_build_payment_edges(postings)).selectExpr(
        "node AS account_rk", "component AS group_rk", "size AS group_size"
    )


def compute_pagerank(
    postings: DataFrame, damping: float = DAMPING, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Compute PageRank per account, treating each posting as a debit-to-credit account edge."""
    return page_rank(_build_payment_edges(postings), damping, iterations).selectExpr(
        "node AS account_rk",
        "rank AS flow_rank",
        "out_links AS debit_count",
        "in_links AS credit_count",
    )


def trace_unknown_funds(postings: DataFrame, known_accounts: DataFrame) -> DataFrame:
    """Find known accounts reachable from unknown ones, with the earliest date and minimum hops."""
    known_df = known_accounts.selectExpr("account_rk", "true AS known").distinct()
    payments_df = _build_payment_edges(postings.filter("debet_amount > 0")).distinct()
    # A path through a second unknown account is dominated by the shorter path that starts there.
    edges_to_known_df = join_skewed(
        payments_df, known_df, {"account_rk": "dst"}, "left_semi"
    )
    edges = snapshot(join_skewed(edges_to_known_df, known_df, {"account_rk": "src"}))
    reachable_df = compute_temporal_reachability(
        edges.rows.filter("known"), edges.rows.filter("known IS NULL")
    )
    edges.discard()
    return reachable_df.selectExpr(
        "node AS account_rk", "first_day AS first_date", "hops AS min_hops"
    )


def find_borrower_groups(deals: DataFrame) -> DataFrame:
    """Group clients connected by shared agreements, with each group's client and deal counts."""
    client_deals_df = deals.filter("client_rk IS NOT NULL")
    parties_df = client_deals_df.filter("agreement_rk IS NOT NULL").select(
        "agreement_rk", "client_rk"
    )
    # Linking each client to the agreement's lowest client key avoids generating all pairs.
    shared_agreements_df = (
        parties_df.groupBy("agreement_rk")
        .agg(*named(src="min(client_rk)", last_rk="max(client_rk)"))
        .filter("src < last_rk")
    )
    edges_df = join_skewed(
        parties_df,
        shared_agreements_df,
        ["agreement_rk"],
        "inner",
        where="src <> client_rk",
    )
    components_df = connected_components(edges_df.selectExpr("src", "client_rk AS dst"))

    grouped_df = join_skewed(
        client_deals_df, components_df, {"node": "client_rk"}
    ).selectExpr(
        "client_rk",
        "coalesce(component, client_rk) AS group_rk",
        "coalesce(size, 1) AS group_clients",
        "deal_rk",
    )
    deal_counts_df = grouped_df.groupBy("group_rk").agg(
        *named(group_deals="count(DISTINCT deal_rk)")
    )
    return join_skewed(
        grouped_df.drop("deal_rk").distinct(), deal_counts_df, ["group_rk"]
    )
