"""K-means segmentation of accounts by posting behaviour."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions import named
from tallyhouse.marts.turnover import explode_posting_legs
from tallyhouse.sources.scratch import snapshot

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("debit_count", "credit_count", "counterparties", "active_days")


def build_account_features(postings: DataFrame) -> DataFrame:
    """Count each account's debits, credits, distinct counterparties and active days."""
    return (
        explode_posting_legs(postings)
        .groupBy("account_rk")
        .agg(
            *named(
                debit_count="count_if(is_debit)",
                credit_count="count_if(NOT is_debit)",
                counterparties="count(DISTINCT counterparty_rk)",
                active_days="CAST(count(DISTINCT oper_date) AS int)",
            )
        )
    )


def _standardise_feature(column: str, mean: float | None, stddev: float | None) -> str:
    return f"(log1p({column}) - {mean!r}D) / {stddev!r}D" if stddev else "0D"


def segment_accounts(
    postings: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return `build_account_features` plus a `segment` from k-means on standardised log features.

    Segments are numbered from least to most active.
    """
    features = snapshot(
        build_account_features(postings),
        {
            name: f"array(avg(log1p({name})), stddev_pop(log1p({name})))"
            for name in FEATURE_COLUMNS
        },
    )
    if not any(features.figures[name][1] for name in FEATURE_COLUMNS):
        return features.rows.select("*", *named(segment="0"))
    scaled_exprs = ", ".join(
        _standardise_feature(name, *features.figures[name]) for name in FEATURE_COLUMNS
    )
    vectors_df = features.rows.withColumn(
        "features", array_to_vector(expr(f"array({scaled_exprs})"))
    )
    # Most feature vectors are duplicates, so fit on the distinct vectors, weighted by count.
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.01, weightCol="count")
    model = kmeans.fit(vectors_df.groupBy("features").count())
    cluster_ranks = np.argsort(
        np.argsort([centroid.sum() for centroid in model.clusterCenters()])
    )
    segment_col = lit(cluster_ranks.tolist())[col("prediction")].alias("segment")
    return model.transform(vectors_df).select(*features.rows.columns, segment_col)
