"""Tests that check approximate aggregates against exact counts and models against held-out data."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from statistics import median

import numpy as np
import pytest

from tallyhouse import schemas
from tallyhouse.analytics import queries
from tallyhouse.analytics.anomalies import score_postings
from tallyhouse.analytics.estimates import (
    estimate_amount_percentiles,
    find_busiest_accounts,
)
from tallyhouse.analytics.forecast import forecast_closing_balances
from tallyhouse.analytics.propensity import score_holiday_propensity
from tallyhouse.analytics.segments import FEATURE_COLUMNS, segment_accounts
from tallyhouse.defaults import FORECAST_CUTOFF, TRAIN_BEFORE
from tallyhouse.expected import load_expected_sql
from tests.comparison import fetch_rows
from tests.rows import to_multiset, jan
from tests.small_books import DOLLAR, InMemoryBooks, account, debit, rate
from tests.test_graph import brute_force_pagerank


@pytest.fixture(scope="module")
def links(odd_dir):
    """Return the date, debit account and credit account of every stored posting."""
    postings_sql = load_expected_sql("stored_postings")
    return fetch_rows(
        odd_dir,
        f"SELECT oper_date, debet_account_rk, credit_account_rk FROM ({postings_sql})",
    )


def area_under_curve(labels, scores):
    negatives = sorted(score for label, score in zip(labels, scores) if not label)
    positives = [score for label, score in zip(labels, scores) if label]
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def test_flow_ranks_match_reference_pagerank(spark, odd_dir, links):
    ranks = (
        queries.account_flow_rank(spark, odd_dir)
        .select("account_rk", "flow_rank")
        .collect()
    )
    expected = brute_force_pagerank([(src, dst) for _, src, dst in links], 0.85, 20)
    assert dict(ranks) == pytest.approx(expected, rel=1e-9)


def test_activity_estimates_are_within_five_percent(spark, odd_dir, links):
    pairs_by_period = defaultdict(list)
    for day, *pair in links:
        pairs_by_period["day", day].append(tuple(pair))
        pairs_by_period["month", day.replace(day=1)].append(tuple(pair))
    rows = queries.approx_active_accounts(spark, odd_dir).collect()
    assert len(rows) == len(pairs_by_period)
    for row in rows:
        pairs = pairs_by_period[row.level_name, row.period_start]
        accounts = {account for pair in pairs for account in pair}
        assert row.posting_count == len(pairs)
        assert row.active_accounts == pytest.approx(len(accounts), rel=0.05, abs=2)
        assert row.account_pairs == pytest.approx(len(set(pairs)), rel=0.05, abs=2)


def test_counterparty_estimates_are_within_ten_percent(spark, odd_dir, links):
    pairs = [(src, dst) for _, src, dst in links]
    debits, credits = map(Counter, zip(*pairs))
    payees, payers = map(Counter, zip(*set(pairs)))
    rows = queries.approx_counterparties(spark, odd_dir).collect()
    assert len(rows) == len(debits | credits)
    for key, debit_count, credit_count, *estimates in rows:
        assert (debit_count, credit_count) == (debits[key], credits[key])
        assert estimates == pytest.approx([payees[key], payers[key]], rel=0.1)


def test_percentiles_preserve_decimals_beyond_double_precision(frame):
    books = InMemoryBooks(frame, postings=[debit(1, 1, "-9999999999999999.97")])
    estimates_df = estimate_amount_percentiles(books.postings, books.accounts, [50])
    assert to_multiset(estimates_df) == to_multiset(
        [(None, 50, 1, Decimal("-9999999999999999.97"))]
    )


def test_busiest_accounts_match_exact_heavy_hitters(spark, odd_dir, links):
    leg_counts = Counter(account for _, *pair in links for account in pair)
    assert to_multiset(queries.approx_busiest_accounts(spark, odd_dir)) == to_multiset(
        (key, count, leg_counts.total())
        for key, count in leg_counts.items()
        if count * 1000 >= leg_counts.total()
    )


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(frame):
    postings = [
        (jan(1), -1 if n % 10 == 0 else 2 * n, 2 * n + 1, 1, 1) for n in range(2000)
    ]
    busiest_df = find_busiest_accounts(frame(schemas.POSTINGS, *postings), share=0.05)
    assert to_multiset(busiest_df) == to_multiset([(-1, 200, 4000)])


def test_holiday_propensity_beats_base_rate_per_deal_type(spark, odd_dir):
    deals = fetch_rows(
        odd_dir,
        f"""SELECT deal_rk, min(deal_type_cd), min(deal_start_date) < DATE '{TRAIN_BEFORE}',
                (deal_rk IN (SELECT deal_rk FROM rd_loan_holiday)) IS TRUE
            FROM rd_deal_info WHERE deal_rk IS NOT NULL GROUP BY deal_rk ORDER BY deal_rk""",
    )
    labels_by_type = defaultdict(list)
    for _, deal_type, is_train, label in deals:
        for group in {deal_type, None} if is_train else ():
            labels_by_type[group].append(label)
    base_rates = {
        deal_type: np.mean(labels) for deal_type, labels in labels_by_type.items()
    }
    keys, deal_types, _, labels = zip(*(deal for deal in deals if not deal[2]))
    baseline = [base_rates.get(deal_type, base_rates[None]) for deal_type in deal_types]

    *keys_and_labels, scores = zip(
        *sorted(queries.holiday_propensity(spark, odd_dir).collect())
    )
    assert keys_and_labels == [keys, labels] and 0 <= min(scores) <= max(scores) <= 1
    assert area_under_curve(labels, scores) > area_under_curve(labels, baseline)


def test_propensity_defaults_to_one_half_without_training_data(frame):
    deals_df = frame(schemas.DEALS, {"deal_rk": 1}, {"deal_rk": 1}, {"deal_rk": None})
    scores_df = score_holiday_propensity(
        deals_df, frame(schemas.HOLIDAYS, {"deal_rk": 1}), date(2023, 1, 1)
    )
    assert to_multiset(scores_df) == to_multiset([(1, True, 0.5)])


def test_forecast_beats_last_known_balance_baseline(spark, odd_dir):
    balances = {
        (key, day): amount
        for key, day, amount in fetch_rows(odd_dir, load_expected_sql("known_closings"))
    }
    last_balances = {
        key: amount
        for (key, day), amount in sorted(balances.items())
        if day <= FORECAST_CUTOFF
    }
    rows = queries.balance_forecast(spark, odd_dir).collect()
    assert len(rows) == 7 * len(last_balances)
    errors = defaultdict(lambda: np.zeros(2))
    for key, day, actual, last_balance, forecast in rows:
        assert (actual, last_balance) == (
            balances.get((key, day)),
            last_balances[key],
        ) and np.isfinite(forecast)
        if actual is not None:
            errors[key] += abs(forecast - float(actual)), abs(
                float(last_balance - actual)
            )
    assert (
        median(
            model_error / naive_error
            for model_error, naive_error in errors.values()
            if naive_error
        )
        <= 0.9
    )


def test_forecast_extrapolates_trend_and_seasonality_and_ignores_data_after_cutoff(
    frame,
):
    def closing_balance(day):
        return 1000 + 5 * day + 40 * (day % 7 == 2)

    history = [
        (1, jan(day), 0, closing_balance(day)) for day in range(1, 27) if day != 10
    ]
    balances_df = frame(
        schemas.DAILY_SUMS, *history, (1, jan(30), 0, -(10**9)), (2, jan(3), 0, 7)
    )
    forecasts = sorted(forecast_closing_balances(balances_df, jan(28)).collect())
    assert [row.forecast_out_sum for row in forecasts] == pytest.approx(
        [closing_balance(day) for day in range(29, 36)] + [7] * 7
    )


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, odd_dir, links):
    legs_by_account = defaultdict(list)
    for day, src, dst in links:
        legs_by_account[src].append((True, dst, day))
        legs_by_account[dst].append((False, src, day))
    rows = queries.account_segments(spark, odd_dir).collect()
    assert len(rows) == len(legs_by_account)
    for row in rows:
        debit_flags, counterparties, days = zip(*legs_by_account[row.account_rk])
        expected = (
            debit_flags.count(True),
            debit_flags.count(False),
            len(set(counterparties)),
            len(set(days)),
        )
        assert tuple(row[name] for name in FEATURE_COLUMNS) == expected

    features = np.log1p([[row[name] for name in FEATURE_COLUMNS] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95


def test_accounts_with_identical_features_share_a_segment(frame):
    postings_df = frame(
        schemas.POSTINGS, (jan(1), 1, 2, 1, 1), (jan(1), 2, 1, None, None)
    )
    assert to_multiset(segment_accounts(postings_df), "segment") == {(0,): 2}


def test_injected_anomalies_get_the_highest_scores(frame):
    rng = random.Random(6)
    workdays = [jan(day) for day in range(1, 32) if jan(day).weekday() < 5]
    normal_postings = [
        (rng.choice(workdays), payer + rng.choice([10, 20]), payer, 1, amount)
        for payer, typical_amount in [(1, 100), (2, 100_000)]
        for amount in rng.choices(
            range(typical_amount * 9 // 10, typical_amount * 11 // 10), k=150
        )
    ]
    anomalies = {
        "amount_surprise": (jan(9), 11, 1, 1, 100_000),
        "day_surprise": (jan(14), 12, 2, 1, 100_000),
        "counterparty_surprise": (jan(9), 77, 1, 1, 100),
    }
    edge_cases = [(jan(9), 11, 1, None, None), (jan(9), 5, 5, 0, 0)]
    books = InMemoryBooks(
        frame,
        accounts=[account(2, currency=DOLLAR)],
        rates=[rate(1, 31, 2)],
        postings=[*normal_postings, *anomalies.values(), *edge_cases],
    )
    rows = score_postings(books.postings, books.accounts, books.rates).collect()
    assert len(rows) == 305 and all(0 <= row.anomaly_score < np.inf for row in rows)
    top_rows = sorted(rows, key=lambda row: row.anomaly_score)[-3:]
    assert {
        max(anomalies, key=row.__getitem__): row[:5] for row in top_rows
    } == anomalies


def test_anomaly_scores_are_finite_even_for_large_negative_amounts(
    spark, odd_dir, links
):
    scores_df = queries.posting_anomaly_scores(spark, odd_dir)
    finite_df = scores_df.filter("anomaly_score >= 0 AND anomaly_score < double('inf')")
    assert finite_df.selectExpr("count(*)", "min(debet_amount) < -1e12").first() == (
        len(links),
        True,
    )
