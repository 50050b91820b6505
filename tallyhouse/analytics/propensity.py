"""Repayment holiday propensity model for deals, using L2-regularised logistic regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions import named
from tallyhouse.functions.dates import literal
from tallyhouse.sources.scratch import new_scratch_path, snapshot

CATEGORICAL_COLUMNS = ["deal_type_cd", "product_rk", "department_rk"]

# Feature hashing needs no pass to index the categories, and handles null and unseen values.
NUM_HASHED_FEATURES = 2**13

# Prior standard deviation of a category's effect on the log-odds. Rare ones shrink towards zero.
COEFFICIENT_PRIOR_STDDEV = 0.7


def build_deal_features(
    deals: DataFrame, holidays: DataFrame, train_before: date
) -> DataFrame:
    """Return one row per deal with its features, `had_holiday` label and `older` training flag."""
    features_df = (
        deals.filter("deal_rk IS NOT NULL")
        .groupBy("deal_rk")
        .agg(
            *named(
                older=f"coalesce(min(deal_start_date) < {literal(train_before)}, false)",
                log_sum="ln(max(deal_sum))",
                **{name: f"min({name})" for name in CATEGORICAL_COLUMNS},
            )
        )
    )
    holiday_deals_df = holidays.selectExpr("deal_rk", "true AS taken").distinct()
    return features_df.join(holiday_deals_df, "deal_rk", "left").selectExpr(
        *features_df.columns, "taken IS NOT NULL AS had_holiday"
    )


def score_holiday_propensity(
    deals: DataFrame, holidays: DataFrame, train_before: date
) -> DataFrame:
    """Train on deals that started before `train_before` and return a `score` for all the others."""
    features = snapshot(
        build_deal_features(deals, holidays, train_before),
        {
            "examples": "count_if(older)",
            "positives": "count_if(older AND had_holiday)",
            "typical": "coalesce(avg(if(older, log_sum, NULL)), 0D)",
        },
    )
    train_count, positive_count, mean_log_sum = (
        features.figures[name] for name in ("examples", "positives", "typical")
    )
    if positive_count in (0, train_count):
        base_rate = lit((positive_count + 1) / (train_count + 2)).alias("score")
        return features.rows.filter("NOT older").select(
            "deal_rk", "had_holiday", base_rate
        )

    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=["size", *CATEGORICAL_COLUMNS],
        categoricalCols=CATEGORICAL_COLUMNS,
        outputCol="features",
    )
    encoded_df = hasher.transform(
        features.rows.select(
            "*",
            *named(
                size=f"coalesce(log_sum - ({mean_log_sum!r}D), 0D)",
                label="double(had_holiday)",
            ),
        )
    )
    regression = LogisticRegression(
        regParam=1 / (train_count * COEFFICIENT_PRIOR_STDDEV**2),
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    # Save and reload the model to drop its training summary, which cannot be sent to executors.
    model_path = new_scratch_path(deals.sparkSession, "model")
    regression.fit(encoded_df.filter("older")).save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(
        encoded_df.filter("NOT older")
    )
    return scored_df.select(
        "deal_rk", "had_holiday", vector_to_array("probability")[1].alias("score")
    )
