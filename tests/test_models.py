"""Tests that validate models against reference implementations or held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    assert_same_rows,
    create_df,
    collect_dicts,
    collect_tuples,
    run_sql,
    make_ticket,
)
from ticketlake import schema
from ticketlake.models import adjustment, anomalies, predictors, scorecard, segments
from ticketlake.models.scorecard import Scorecard
from ticketlake.operators import customers, trends
from ticketlake.queries import modelling
from ticketlake.queries.data_quality import DEDUPLICATE_TICKETS_SQL
from ticketlake.queries.sql_parts import IS_OPEN
from ticketlake.sources.dataset import Dataset
from ticketlake.sources.literal import create_literal_df

CUTOFF = datetime(2026, 3, 1)


@pytest.fixture
def large(spark, sample_data):
    return Dataset(spark, str(sample_data / "sf0.1"))


@pytest.fixture(params=["tangled", "sample"])
def data(request, spark, tangled_data, sample_data):
    folders = {"tangled": tangled_data, "sample": str(sample_data / "sf0.01")}
    return Dataset(spark, folders[request.param])


def log_loss(labels, probabilities):
    labels = labels.to_numpy(dtype=bool)
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_breach_risk_outperforms_base_rate(spark, large):
    scored_pdf = modelling.breach_risk_model(spark, large.folder).toArrow().to_pandas()
    tickets_pdf = large.tickets.toArrow().to_pandas()
    assert len(scored_pdf) == (tickets_pdf.created_at >= CUTOFF).sum()
    assert scored_pdf.breach_probability.between(0, 1, inclusive="neither").all()
    base_rate = (
        tickets_pdf[tickets_pdf.created_at < CUTOFF]
        .sla_breached.dropna()
        .astype(bool)
        .mean()
    )
    holdout_pdf = scored_pdf[scored_pdf.created_at < "2026-03-25"].dropna(
        subset="sla_breached"
    )
    loss = log_loss(holdout_pdf.sla_breached, holdout_pdf.breach_probability)
    assert loss < 0.95 * log_loss(holdout_pdf.sla_breached, base_rate)


def test_triage_outperforms_base_rate(spark, large):
    holdout_pdf = (
        modelling.severity_triage_model(spark, large.folder).toArrow().to_pandas()
    )
    holdout_pdf = holdout_pdf.dropna(subset="urgent")
    train_severities = (
        large.tickets.toArrow().to_pandas().query("created_at < @CUTOFF").severity
    )
    base_rate = (
        train_severities.isin(["P1", "P2"]).sum()
        / train_severities.isin(schema.SEVERITIES).sum()
    )
    loss = log_loss(holdout_pdf.urgent, holdout_pdf.urgent_probability)
    assert loss < 0.9 * log_loss(holdout_pdf.urgent, base_rate)


def test_resolution_time_outperforms_per_severity_median(spark, large):
    holdout_pdf = (
        modelling.resolution_time_model(spark, large.folder).toArrow().to_pandas()
    )
    holdout_pdf = holdout_pdf.dropna(subset="actual_hours")
    train_pdf = (
        large.tickets.toArrow().to_pandas().query("created_at < resolved_at < @CUTOFF")
    )
    hours = (train_pdf.resolved_at - train_pdf.created_at).dt.total_seconds() / 3600
    medians = holdout_pdf.severity.map(
        hours.groupby(train_pdf.severity).median()
    ).fillna(hours.median())

    def mean_abs_log_error(predicted):
        return np.abs(np.log(predicted / holdout_pdf.actual_hours)).mean()

    assert mean_abs_log_error(holdout_pdf.predicted_hours) < 0.9 * mean_abs_log_error(
        medians
    )


def make_tickets_with_outlier_dealer():
    """Generate tickets whose breach rate depends only on the dealer: 90% for one, 10% for the rest."""
    rng = random.Random(3)
    dealers = rng.choices(["slow", "a", "b", None], k=1500)
    return [
        make_ticket(
            ticket_id=str(n),
            created_at=CUTOFF - timedelta(hours=rng.randrange(1, 500)),
            dealer_id=dealer,
            channel=rng.choice(["Hotline", "Web Form"]),
            sla_breached=rng.random() < (0.9 if dealer == "slow" else 0.1),
        )
        for n, dealer in enumerate(dealers)
    ]


def test_saved_model_scores_unseen_values_and_training_respects_cutoff(spark, store):
    train_tickets = make_tickets_with_outlier_dealer()
    model = predictors.train_breach_risk(create_df(spark, train_tickets), CUTOFF)
    model.save(store, "risk")
    loaded_model = Scorecard.load(store, "risk")
    weights = dict(collect_tuples(model.weights))
    assert (loaded_model.intercept, dict(collect_tuples(loaded_model.weights))) == (
        model.intercept,
        weights,
    )
    holdout_tickets = [
        make_ticket(dealer_id="a", created_at=CUTOFF, sla_breached=True)
    ] * 500
    retrained_model = predictors.train_breach_risk(
        create_df(spark, train_tickets + holdout_tickets), CUTOFF
    )
    assert dict(collect_tuples(retrained_model.weights)) == pytest.approx(weights)

    new_tickets = [
        make_ticket(ticket_id=name, dealer_id=name) for name in ("slow", "a", "unseen")
    ]
    new_tickets.append(dict.fromkeys(schema.CURATED_FIELDS) | {"ticket_id": "blank"})
    scored_df = predictors.breach_risk(loaded_model, create_df(spark, new_tickets))
    risk = dict(collect_tuples(scored_df, "ticket_id", "breach_probability"))
    assert 0 < risk["a"] < 0.2 and 0.75 < risk["slow"] < 1
    assert risk["a"] < risk["unseen"] < risk["slow"]
    assert (
        0 < risk["blank"] < 0.2
    ), "a missing dealer is a value of its own, and a safe one here"
    with pytest.raises(FileNotFoundError):
        Scorecard.load(store, "never trained")


@pytest.mark.parametrize("times, error", [(1, 0.06), (100, 0.002)])
def test_predictions_converge_to_true_rates_on_skewed_data(spark, times, error):
    def make_dealer_tickets(dealer, count, rate):
        created_at = "2026-02-20 10:00:00"
        flags = (n < rate * count for n in range(count))
        return [
            make_ticket(dealer_id=dealer, created_at=created_at, sla_breached=f)
            for f in flags
        ]

    rates = {"common": 0.1, "slow": 0.8, "fair": 0.4}
    tickets = (
        make_dealer_tickets("common", 5000, 0.1)
        + make_dealer_tickets("slow", 500, 0.8)
        + make_dealer_tickets("fair", 500, 0.4)
    )
    model = predictors.train_breach_risk(
        create_df(spark, tickets).join(spark.range(times)), CUTOFF
    )
    test_df = create_df(
        spark,
        [make_dealer_tickets(name, 1, 0)[0] | {"ticket_id": name} for name in rates],
    )
    risk = dict(
        collect_tuples(
            predictors.breach_risk(model, test_df), "ticket_id", "breach_probability"
        )
    )
    assert risk == pytest.approx(rates, abs=error)


def test_rare_feature_values_keep_their_weights_in_large_table(spark):
    row_id = F.col("id")
    dealer = F.when(row_id == 0, "once").when(row_id <= 40, "small").otherwise("large")
    model = scorecard.fit(
        spark.range(5_000_000), {"dealer": dealer}, row_id <= 40, logistic=False
    )
    expected = {"dealer=once": 1 / 41, "dealer=small": 0.5, "dealer=large": 0}
    assert dict(collect_tuples(model.weights)) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("count", [0, 3, 60])
def test_small_or_single_class_training_set_gives_valid_scores(spark, count):
    five_hour_ticket = make_ticket(
        created_at="2026-02-01 00:00:00", resolved_at="2026-02-01 05:00:00"
    )
    train_df = create_df(spark, [five_hour_ticket] * count)
    test_df = create_df(spark, [make_ticket()])
    risk_df = predictors.breach_risk(
        predictors.train_breach_risk(train_df, CUTOFF), test_df
    )
    ((probability,),) = collect_tuples(risk_df, "breach_probability")
    assert 0 < probability <= 0.5
    hours_df = predictors.resolution_time(
        predictors.train_resolution_time(train_df, CUTOFF), test_df
    )
    assert collect_tuples(hours_df, "predicted_hours") == [
        (pytest.approx(5 if count else 1),)
    ]


def test_explanations_identify_outlier_dealer_for_open_tickets_only(spark):
    model = predictors.train_breach_risk(
        create_df(spark, make_tickets_with_outlier_dealer()), CUTOFF
    )
    tickets = [
        make_ticket(ticket_id="risky", dealer_id="slow"),
        make_ticket(ticket_id="risky", dealer_id="slow"),
        make_ticket(ticket_id="safe", dealer_id="a"),
        make_ticket(ticket_id="closed since", dealer_id="slow"),
        make_ticket(
            ticket_id="closed since", dealer_id="slow", status="Closed", updated_at=NOW
        ),
    ]
    explanations_df = predictors.explain_breach_risk(model, create_df(spark, tickets))
    reasons = collect_dicts(explanations_df.orderBy("reason_no"))
    assert {reason["ticket_id"] for reason in reasons} == {"risky"}
    assert [reason["reason_no"] for reason in reasons] == list(
        range(1, len(reasons) + 1)
    )
    assert (reasons[0]["attribute"], reasons[0]["value"]) == ("dealer_id", "slow")
    factors = [reason["odds_factor"] for reason in reasons]
    assert (
        factors == sorted(factors, reverse=True) and factors[0] > 5 and factors[-1] > 1
    )


def test_injected_anomalies_score_highest(spark):
    normal_tickets = [
        make_ticket(ticket_id=str(n), dealer_id=f"DLR-DE-00{n % 8}") for n in range(400)
    ]
    anomalous_tickets = [
        make_ticket(ticket_id="abroad", dealer_id="DLR-US-001"),
        make_ticket(ticket_id="vintage", model_year=1970),
        make_ticket(ticket_id="at night", created_at="2026-03-10 03:00:00"),
    ]
    scores_df = anomalies.score_ticket_anomalies(
        create_df(spark, normal_tickets + anomalous_tickets)
    ).orderBy(F.desc("surprise"))
    actual = collect_tuples(scores_df, "ticket_id", "main_trait")
    assert len(actual) == 403
    assert dict(actual[:3]) == {
        "abroad": "dealer_for_market",
        "vintage": "year_for_series",
        "at night": "hour_for_market",
    }


@pytest.mark.parametrize("usual", [49_000, 200_000])
def test_anomaly_score_reflects_category_frequency_at_any_table_size(spark, usual):
    rare_df = create_df(
        spark, [make_ticket(ticket_id="rare", category=f"text {n}") for n in range(400)]
    )
    tickets_df = rare_df.union(
        create_df(spark, [make_ticket()]).join(spark.range(usual)).drop("id")
    )
    actual = (
        anomalies.score_ticket_anomalies(tickets_df).where("ticket_id = 'rare'").first()
    )
    assert actual.surprise == pytest.approx(math.log2(usual) * usual / (usual + 400))


def traits_of(row):
    """Return the (context, value) feature pairs used to compute a ticket's anomaly score."""
    created = row["created_at"]
    resolved = row["resolved_at"]
    market = row["market"]
    series = row["model_series"]
    category = row["category"]
    duration_bucket = None
    if created and resolved:
        hours = (resolved - created) / timedelta(hours=1)
        duration_bucket = -1 if hours < 0 else int(hours + 1).bit_length() - 1
    return [
        (market, created and created.hour),
        (market, created and created.date()),
        (market, row["dealer_id"]),
        (market, series),
        (series, row["model_year"]),
        (series, category),
        (category, row["severity"]),
        (category, row["channel"]),
        (row["severity"], duration_bucket),
    ]


def test_anomaly_scores_match_reference_implementation(data):
    tickets = collect_dicts(data.tickets)
    expected = np.zeros(len(tickets))
    for pairs in zip(*map(traits_of, tickets)):
        counts, log_counts_by_context = Counter(pairs), defaultdict(list)
        for pair in pairs:
            log_counts_by_context[pair[0]].append(math.log2(counts[pair]))
        mean_log_counts = {
            context: np.mean(log_counts)
            for context, log_counts in log_counts_by_context.items()
        }
        expected += [
            mean_log_counts[pair[0]] - math.log2(counts[pair]) for pair in pairs
        ]
    actual = collect_tuples(
        anomalies.score_ticket_anomalies(data.tickets), "ticket_id", "surprise"
    )
    assert_same_rows(
        actual,
        [(t["ticket_id"], score) for t, score in zip(tickets, expected.tolist())],
    )


def test_explanations_match_top_weights_from_reference_lookup(spark, tangled_data):
    weights = {
        "severity=P1": 0.9,
        "severity": 0.4,
        "category=": 0.7,
        "category=Brakes": -0.3,
    }
    weights |= {
        "channel=Hotline": 0.2,
        "market=DE": 0.35,
        "hour=0": 0.15,
        "model_year=2024": 0.05,
    }
    model = Scorecard(
        -0.62, create_literal_df(spark, weights.items(), "term string, weight double")
    )
    columns, latest_open_rows = run_sql(
        tangled_data, f"FROM ({DEDUPLICATE_TICKETS_SQL}) WHERE {IS_OPEN}"
    )
    expected = []
    for row in (dict(zip(columns, values)) for values in latest_open_rows):
        row["hour"] = row["created_at"] and row["created_at"].hour
        terms = {
            name: name if value is None else f"{name}={value}"
            for name, value in row.items()
        }
        contributions = sorted(
            (weights[term], name) for name, term in terms.items() if term in weights
        )
        risk = 1 / (
            1 + math.exp(-model.intercept - sum(weight for weight, _ in contributions))
        )
        expected += [
            (row["ticket_id"], risk, rank, name, math.exp(weight))
            for rank, (weight, name) in zip((1, 2, 3), reversed(contributions))
            if risk >= 0.5 and weight > 0
        ]
    actual_df = predictors.explain_breach_risk(
        model, Dataset(spark, tangled_data).tickets
    )
    assert len(expected) > 20
    assert_same_rows(
        collect_tuples(actual_df.drop("created_at", "dealer_id", "value")), expected
    )


def reference_ridge_factors(tickets):
    """Compute dealer factors by solving the ridge normal equations with one observation per ticket."""
    features = ("dealer_id", "severity", "category")
    valid_tickets = [
        t
        for t in tickets
        if None not in (t[name] for name in (*features, "created_at", "resolved_at"))
        and t["resolved_at"] > t["created_at"]
    ]
    y = np.log(
        [
            (t["resolved_at"] - t["created_at"]) / timedelta(hours=1)
            for t in valid_tickets
        ]
    )
    y -= y.mean()
    levels = {(name, t[name]) for t in valid_tickets for name in features}
    level_to_index = {level: n for n, level in enumerate(levels)}
    level_indices = np.array(
        [[level_to_index[name, t[name]] for name in features] for t in valid_tickets]
    )
    normal_matrix = np.eye(len(level_to_index))
    np.add.at(normal_matrix, (level_indices[:, :, None], level_indices[:, None, :]), 1)
    effects = np.linalg.solve(
        normal_matrix, np.bincount(level_indices.ravel(), np.repeat(y, 3))
    )
    dealer_indices = level_indices[:, 0]
    mean_effect = effects[dealer_indices].mean()
    return [
        (
            value,
            (dealer_indices == n).sum(),
            math.exp(y[dealer_indices == n].mean()),
            math.exp(effects[n] - mean_effect),
        )
        for (name, value), n in level_to_index.items()
        if name == "dealer_id"
    ]


def test_adjusted_speed_matches_reference_ridge_regression(data):
    actual = collect_tuples(adjustment.dealer_adjusted_speed(data.tickets))
    assert_same_rows(actual, reference_ridge_factors(collect_dicts(data.tickets)))


@pytest.mark.parametrize("dealers", [1, 3, 4200])
def test_adjusted_speed_handles_low_and_high_dealer_cardinality(spark, dealers):
    rng = random.Random(dealers)
    tickets = [
        make_ticket(
            dealer_id=f"d{n % dealers}",
            category=rng.choice("abc"[: min(dealers, 3)]),
            created_at=NOW,
            resolved_at=NOW + timedelta(hours=rng.uniform(1, 50)),
        )
        for n in range(2 * dealers)
    ]
    factors_df = adjustment.dealer_adjusted_speed(create_df(spark, tickets))
    actual = dict(collect_tuples(factors_df, "dealer_id", "adjusted_factor"))
    assert actual == pytest.approx(
        {row[0]: row[3] for row in reference_ridge_factors(tickets)}, rel=1e-6
    )


def test_adjusted_speed_stays_exact_with_many_rare_categories(spark):
    rng = random.Random(2)
    tickets = []
    for n in range(300):
        ticket = make_ticket(
            dealer_id=rng.choice("abc"),
            category=f"pasted text {n}" if n % 2 else "Brakes",
            created_at=NOW,
            resolved_at=NOW + timedelta(hours=rng.uniform(1, 50)),
        )
        tickets += [ticket] * rng.randrange(1, 4)
    actual = collect_tuples(adjustment.dealer_adjusted_speed(create_df(spark, tickets)))
    assert_same_rows(actual, reference_ridge_factors(tickets))


def test_cell_level_raking_matches_row_level_raking(data):
    target_shares = {
        (name, value): share
        for name, value, share in collect_tuples(data.field_values)
        if share
    }
    fields = ("severity", "category", "channel")
    tickets_pdf = data.tickets.toArrow().to_pandas().dropna(subset="sla_breached")
    for name in fields:
        tickets_pdf[f"{name}_share"] = [
            target_shares.get((name, value)) for value in tickets_pdf[name]
        ]
    eligible_pdf = tickets_pdf.dropna(subset=[f"{name}_share" for name in fields])
    expected = []
    for market, group in eligible_pdf.groupby("market"):
        weight = group.model_year * 0 + 1.0
        breached = group.sla_breached.astype(bool)
        for name in fields * 20:
            current_share = weight.groupby(group[name]).transform("sum") / weight.sum()
            weight *= group[f"{name}_share"] / current_share
        adjusted_rate = weight[breached].sum() / weight.sum()
        expected.append((market, len(group), breached.mean(), adjusted_rate))
    actual = collect_tuples(
        adjustment.mix_adjusted_breach_rate(data.tickets, data.field_values)
    )
    assert_same_rows(actual, expected)


def k_means_inertia(points, rng):
    centroids = points[rng.choice(len(points), 4, replace=False)]
    for _ in range(50):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
        )
    return ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()


def test_cluster_dealers_raises_on_non_convergence(large, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError):
        segments.cluster_dealers(large.tickets, large.field_values)


def test_cluster_dealers_returns_converged_k_means_solution(data):
    segments_pdf = (
        segments.cluster_dealers(data.tickets, data.field_values).toArrow().to_pandas()
    )
    tickets_pdf = data.tickets.toArrow().to_pandas()
    channels = [
        value
        for name, value, _ in collect_tuples(data.field_values)
        if name == "channel"
    ]
    features_pdf = tickets_pdf[["dealer_id"]].assign(
        breach_share=tickets_pdf.sla_breached.eq(True),
        open_share=tickets_pdf.status.notna()
        & ~tickets_pdf.status.isin(schema.FINISHED_STATUSES),
        **{channel: tickets_pdf.channel == channel for channel in channels},
    )
    ticket_counts = features_pdf.groupby("dealer_id").size()
    assert sorted(segments_pdf.dealer_id) == sorted(
        ticket_counts.index[ticket_counts >= 20]
    )
    shares_pdf = features_pdf.groupby("dealer_id").mean().loc[segments_pdf.dealer_id]
    assert np.allclose(
        segments_pdf[["breach_share", "open_share"]], shares_pdf.iloc[:, :2]
    )

    points = (
        ((shares_pdf - shares_pdf.mean()) / shares_pdf.std(ddof=0)).fillna(0).to_numpy()
    )
    assert set(segments_pdf.segment) == {1, 2, 3, 4}
    centroids = np.array(
        [points[segments_pdf.segment == n].mean(axis=0) for n in (1, 2, 3, 4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == segments_pdf.segment).all()
    rng = np.random.default_rng(5)
    best_inertia = min(k_means_inertia(points, rng) for _ in range(100))
    assert distances.min(axis=1).sum() <= 1.05 * best_inertia


def test_forecast_outperforms_mean_baseline(spark, large):
    forecast_pdf = modelling.volume_forecast(spark, large.folder).toArrow().to_pandas()
    assert len(forecast_pdf) == 10 * 14
    errors = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf.actual, axis="index")
        .abs()
        .sum()
    )
    assert errors["forecast"] < 0.6 * errors["baseline"]


def test_forecast_reproduces_weekly_seasonality_without_data_leakage(spark):
    start = datetime(2026, 3, 18)
    days = [start + timedelta(days=n) for n in range(-70, 0)]
    tickets = [
        make_ticket(created_at=day) for day in days for _ in range(day.weekday())
    ]
    tickets += [
        make_ticket(created_at=start, market=market)
        for market in ("DE", "new", "unlisted")
    ] * 9
    markets_df = create_literal_df(
        spark, [("DE",), ("new",), ("idle",)], "market string"
    )
    expected = [
        (
            market,
            day.date(),
            first_day_count * (day == start),
            3 * volume_scale,
            day.weekday() * volume_scale,
        )
        for market, volume_scale, first_day_count in [
            ("DE", 1.0, 9),
            ("new", 0.0, 9),
            ("idle", 0.0, 0),
        ]
        for day in (start + timedelta(days=n) for n in range(14))
    ]
    forecast_df = trends.forecast_volume(
        create_df(spark, tickets), markets_df, start.date()
    )
    assert_same_rows(collect_tuples(forecast_df), expected)


def test_distinct_estimates_are_within_five_percent(spark, tangled_data, large):
    exact_sql = """
        SELECT market, date_trunc('week', created_at)::DATE AS week_start, count(*),
               count(DISTINCT customer_id), count(DISTINCT vin_last6)
        FROM tickets WHERE created_at IS NOT NULL GROUP BY CUBE (1, 2)
    """
    for folder in (tangled_data, large.folder):
        expected = {row[:2]: row[2:] for row in run_sql(folder, exact_sql)[1]}
        estimates_df = customers.estimate_distinct_reach(Dataset(spark, folder).tickets)
        actual = {row[:2]: row[2:] for row in collect_tuples(estimates_df)}
        assert actual.keys() == expected.keys()
        for group, (ticket_count, *distinct_counts) in expected.items():
            assert actual[group][0] == ticket_count
            assert list(actual[group][1:]) == pytest.approx(
                distinct_counts, rel=0.05, abs=2
            )


def test_distinct_reach_counts_empty_strings_and_ignores_nulls(spark):
    reach_df = customers.estimate_distinct_reach(
        create_df(spark, [make_ticket(customer_id="", vin_last6=None)])
    )
    assert set(collect_tuples(reach_df, "customers", "vehicles")) == {(1, 0)}
