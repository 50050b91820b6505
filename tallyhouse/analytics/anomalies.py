"""Anomaly scoring of postings against the debit account's history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions import named
from tallyhouse.functions.money import convert_to_roubles
from tallyhouse.marts.conversion import with_day_rate
from tallyhouse.operators.skew import join_skewed
from tallyhouse.operators.validity import collect_distinct_months
from tallyhouse.sources.scratch import snapshot

# Weight of the bank-wide prior, in postings per account, so that an account with little history
# is scored mostly against the global statistics.
PRIOR_POSTING_COUNT = 3

# Variance floor, so a few cents do not look anomalous for an account that always pays the same sum.
MIN_VARIANCE = 0.01

PAYER_KEY = "debet_account_rk"
PAYER_PAYEE_KEYS = [PAYER_KEY, "credit_account_rk"]
WEEKDAYS = range(7)
COUNT_PER_WEEKDAY = (
    f"array({', '.join(f'count_if(weekday = {day})' for day in WEEKDAYS)})"
)


def _add_posting_features(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add each posting's rouble amount, its signed logarithm (`size`) and the `weekday`."""
    with_rates_df = with_day_rate(
        postings,
        accounts,
        rates,
        collect_distinct_months(postings, "oper_date"),
        side="debet",
    )
    return with_rates_df.select(
        *schemas.POSTINGS.columns,
        *named(
            debet_rub=convert_to_roubles("debet_amount", "debet_reduced_cource"),
            size="sign(debet_rub) * log1p(abs(debet_rub))",
            weekday="weekday(oper_date)",
        ),
    )


def _add_payer_stats(centred_df: DataFrame) -> DataFrame:
    """Add per-payer aggregates and a `one_off` flag for payees that the payer paid only once."""
    payer_stats_df = centred_df.groupBy(PAYER_KEY).agg(
        *named(
            others="count(*) - 1",
            other_amounts="count(deviation) - 1",
            deviations="sum(deviation)",
            squares="sum(deviation * deviation)",
            days=COUNT_PER_WEEKDAY,
        )
    )
    paid_once_df = centred_df.groupBy(*PAYER_PAYEE_KEYS).count().filter("count = 1")
    one_off_pairs_df = snapshot(
        paid_once_df.selectExpr(*PAYER_PAYEE_KEYS, "true AS one_off")
    ).rows
    one_off_counts_df = one_off_pairs_df.groupBy(PAYER_KEY).agg(
        *named(one_off_payees="count(*)")
    )
    flagged_df = join_skewed(centred_df, one_off_pairs_df, PAYER_PAYEE_KEYS)
    return join_skewed(
        flagged_df,
        payer_stats_df.join(one_off_counts_df, PAYER_KEY, "left"),
        [PAYER_KEY],
    )


def score_postings(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return each posting with its amount, weekday and counterparty anomaly scores and their sum.

    Each score is on the scale of a negative log-likelihood under the debit account's profile.
    Amount and weekday statistics are leave-one-out, so an outlier cannot mask itself by skewing
    its own baseline. A null amount contributes zero.
    """
    features = snapshot(
        _add_posting_features(postings, accounts, rates),
        {"mean": "avg(size)", "variance": "var_pop(size)", "days": COUNT_PER_WEEKDAY},
    )
    mean, variance = (
        f"({features.figures[name] or 0.0!r}D)" for name in ("mean", "variance")
    )
    weekday_priors = ", ".join(
        f"{(count + 1) / (features.row_count + len(WEEKDAYS))!r}D"
        for count in features.figures["days"]
    )
    with_stats_df = _add_payer_stats(
        features.rows.select("*", *named(deviation=f"size - {mean}"))
    )

    weight = f"(other_amounts + {PRIOR_POSTING_COUNT})"
    second_moment = f"(squares - deviation * deviation + {PRIOR_POSTING_COUNT} * {variance}) / {weight}"
    baseline_df = with_stats_df.select(
        "*",
        *named(
            usual=f"(deviations - deviation) / {weight}",
            spread=f"greatest({second_moment} - usual * usual, {MIN_VARIANCE}D)",
        ),
    )
    smoothed_weekday_count = (
        f"days[weekday] - 1 + {PRIOR_POSTING_COUNT} * array({weekday_priors})[weekday]"
    )
    score_exprs = {
        "amount_surprise": "coalesce(pow(deviation - usual, 2) / spread / 2, 0D)",
        "day_surprise": f"ln((others + {PRIOR_POSTING_COUNT}) / ({smoothed_weekday_count}))",
        # A one-off payee scores higher the rarer such payees are for the account.
        "counterparty_surprise": "if(one_off, ln((others + 1) / one_off_payees), 0D)",
    }
    scored_df = baseline_df.select(
        *schemas.POSTINGS.columns, "debet_rub", *named(**score_exprs)
    )
    return scored_df.select("*", *named(anomaly_score=" + ".join(score_exprs)))
