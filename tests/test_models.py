"""Evaluate models on held-out events and check for data leakage."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from postledger.plans.engagement.trial import with_enrolment_outcomes
from postledger.plans.models import (
    bounce_status,
    churn,
    machine_opens,
    open_forecast,
    open_propensity,
    recommendations,
    segments,
    send_frequency,
    send_hour,
)
from postledger.plans.models.fitting import DEFAULT_CUT_OFF
from postledger.sources import inputs
from tests.support.builders import at, make_daily_df, event, read_table, write_data_dir
from tests.support.results import (
    assert_same_rows,
    collect_as_dict,
    rows,
    sql,
    fetch_sql_row,
    values,
)

CUT_OFF = "TIMESTAMPTZ '2024-04-01'"


@pytest.fixture(params=["sample_dir", "large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(result, score_col, label_col):
    ranks = pd.Series(result[score_col]).rank()
    positive = np.array(result[label_col])
    assert (
        0
        <= min(result[score_col].to_pylist())
        <= max(result[score_col].to_pylist())
        <= 1
    )
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def write_events_before_cutoff(cut_off, data_dir, folder):
    events = [
        row
        for row in read_table(data_dir, "mail_events_daily")
        if row["timestamp"] < cut_off
    ]
    return write_data_dir(folder, mail_events_daily=events)


def test_open_propensity_ranks_opened_mail_higher(spark, data_dir):
    outcomes_sql = f"""
        SELECT sg_message_id, delivered_at,
               count(*) FILTER (event = 'open' AND timestamp
                   BETWEEN delivered_at AND delivered_at + INTERVAL 168 HOUR) > 0 AS opened
        FROM (SELECT *, min(timestamp) FILTER (event = 'delivered')
                            OVER (PARTITION BY sg_message_id) AS delivered_at
              FROM mail_events_daily)
        WHERE sg_message_id IS NOT NULL
          AND delivered_at >= {CUT_OFF} AND delivered_at < '2024-05-25'
        GROUP BY ALL
    """
    scored = open_propensity.open_propensity_model(spark, data_dir).toArrow()
    assert_same_rows(scored.drop(["score"]), sql(data_dir, outcomes_sql))
    auc = area_under_curve(scored, "score", "opened")
    assert scored.num_rows < 1000 or auc >= 0.67


def test_open_propensity_ignores_future_events(spark, sample_dir, tmp_path):
    truncated_dir = write_events_before_cutoff(
        at("2024-04-16 03:00"), sample_dir, tmp_path
    )
    truncated, full = (
        collect_as_dict(
            open_propensity.open_propensity_model(spark, folder),
            "sg_message_id",
            "score",
        )
        for folder in (truncated_dir, sample_dir)
    )
    assert truncated and truncated == pytest.approx(
        {msg_id: full[msg_id] for msg_id in truncated}
    )


def test_churn_risk_ranks_churned_recipients_higher(spark, data_dir):
    outcomes_sql = f"""
        SELECT email, max(timestamp) < {CUT_OFF} AS churned FROM mail_events_daily
        WHERE event IN ('open', 'click') AND email IS NOT NULL
          AND timestamp >= {CUT_OFF} - INTERVAL 90 DAY AND timestamp < {CUT_OFF} + INTERVAL 60 DAY
        GROUP BY email HAVING min(timestamp) < {CUT_OFF}
    """
    scored = churn.recipient_churn_model(spark, data_dir).toArrow()
    assert_same_rows(scored.drop(["risk"]), sql(data_dir, outcomes_sql))
    auc = area_under_curve(scored, "risk", "churned")
    assert scored.num_rows < 200 or auc >= (0.62 if scored.num_rows >= 1000 else 0.56)


def test_churn_risk_ignores_future_events(spark, sample_dir, tmp_path):
    truncated, full = (
        collect_as_dict(churn.recipient_churn_model(spark, folder), "email", "risk")
        for folder in (
            write_events_before_cutoff(DEFAULT_CUT_OFF, sample_dir, tmp_path),
            sample_dir,
        )
    )
    assert truncated == pytest.approx(full)


def test_segments_explain_most_of_the_variance(spark, data_dir):
    features_sql = """
        WITH messages AS (
            SELECT email, list(event) AS types,
                   max(event_date) FILTER (event IN ('open', 'click')) AS engaged_on
            FROM mail_events_daily WHERE email IS NOT NULL AND sg_message_id IS NOT NULL
            GROUP BY email, sg_message_id
        )
        SELECT email,
               avg(list_contains(types, 'open')::INT) FILTER (list_contains(types, 'delivered'))
                   AS open_share,
               avg(list_contains(types, 'click')::INT) FILTER (list_contains(types, 'delivered'))
                   AS click_share,
               greatest(least((DATE '2024-06-01' - max(engaged_on)) / 365, 1), 0) AS idleness
        FROM messages GROUP BY email HAVING open_share IS NOT NULL
    """
    result = segments.recipient_segments(spark, data_dir).toArrow()
    assert_same_rows(result.drop(["segment"]), sql(data_dir, features_sql))
    pdf = result.to_pandas()
    points = pdf[list(segments.FEATURES)]
    inertia = (
        ((points - points.groupby(pdf["segment"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(pdf["segment"]) <= set(range(5))
    assert (
        len(pdf) < 200
        or inertia <= 0.25 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, data_dir
):
    check_recommendations(spark, data_dir, DEFAULT_CUT_OFF)


def test_recommendations_beat_popularity_baseline_on_earlier_split(
    spark, large_sample_dir, tmp_path
):
    truncated_dir = write_events_before_cutoff(
        DEFAULT_CUT_OFF, large_sample_dir, tmp_path
    )
    assert check_recommendations(spark, truncated_dir, at("2024-03-01")) >= 50


def check_recommendations(spark, data_dir, cut_off):
    evaluation_sql = f"""
        WITH clicks AS (
            SELECT DISTINCT email, split_part(url, '?', 1) AS url_path,
                            timestamp < '{cut_off}' AS past
            FROM mail_events_daily WHERE event = 'click' AND email IS NOT NULL AND url_path <> ''
        ), training AS (
            SELECT * FROM clicks WHERE past
        ), candidates AS (
            SELECT email, url_path,
                   row_number() OVER (PARTITION BY email ORDER BY clickers DESC, url_path) AS place
            FROM (SELECT DISTINCT email FROM training)
            JOIN (SELECT url_path, count(*) AS clickers FROM training GROUP BY ALL) ON true
            ANTI JOIN training USING (email, url_path)
        ), later AS (
            SELECT * FROM candidates SEMI JOIN clicks USING (email, url_path)
        )
        SELECT (SELECT count(*) FROM recommended ANTI JOIN candidates USING (email, url_path)),
               (SELECT list((email, place) ORDER BY email, place) FROM recommended)
                   = (SELECT list((email, place) ORDER BY email, place) FROM candidates
                      WHERE place <= 10),
               (SELECT count(*) - count(DISTINCT (email, url_path)) FROM recommended),
               (SELECT count(DISTINCT email) FROM later),
               (SELECT count(DISTINCT email) FROM later WHERE place <= 10),
               (SELECT count(DISTINCT email) FROM later
                SEMI JOIN recommended USING (email, url_path))
    """
    recommended = recommendations.link_recommendations(spark, data_dir, cut_off)
    ineligible, is_complete, duplicates, holdout_recipients, baseline_hits, hits = (
        fetch_sql_row(data_dir, evaluation_sql, recommended=recommended)
    )
    assert (ineligible, is_complete, duplicates) == (0, True, 0)
    assert holdout_recipients < 50 or hits > baseline_hits
    return holdout_recipients


def test_bounce_classifier_meets_accuracy_threshold(spark, large_sample_dir):
    holdout_sql = f"""
        SELECT event_date, sg_event_id, status FROM mail_events_daily
        WHERE event = 'bounce' AND reason IS NOT NULL AND event_date >= {CUT_OFF}
    """
    result = bounce_status.bounce_status_classifier(spark, large_sample_dir).toArrow()
    assert_same_rows(
        result.drop(["predicted_status"]), sql(large_sample_dir, holdout_sql)
    )
    is_correct = [
        row["status"] == row["predicted_status"]
        for row in rows(result)
        if row["status"]
    ]
    assert np.mean(is_correct) >= 0.82


def test_bounce_classifier_handles_unsegmented_text_and_defaults_to_majority_class(
    spark, tmp_path
):
    # Synthetic mail server responses.
    training = [("宛先は見つかりません", "5.1.1"), *2 * [("mailbox full", "4.2.2")]]
    events = [
        event("bounce", "2024-03-01", reason=text, status=code)
        for text, code in training
    ]
    holdout = ["宛先なし", "", "unheard of", "x " * 20_000 + "宛先"]
    unlabelled = [
        event("bounce", "2024-04-01", reason=text, sg_event_id=text) for text in holdout
    ]

    def predict_statuses(name, history):
        folder = write_data_dir(tmp_path / name, mail_events_daily=history + unlabelled)
        result = bounce_status.bounce_status_classifier(spark, folder)
        return list(
            map(collect_as_dict(result, "sg_event_id", "predicted_status").get, holdout)
        )

    assert predict_statuses("trained", events) == ["5.1.1", "4.2.2", "4.2.2", "5.1.1"]
    assert predict_statuses("untrained", []) == 4 * [None]


def test_per_recipient_send_hours_beat_best_global_hour(spark, data_dir):
    first_opens_sql = f"""
        SELECT email, min(timestamp) < {CUT_OFF} AS past,
               hour(timezone('Asia/Tokyo', min(timestamp))) AS hour
        FROM mail_events_daily
        WHERE event = 'open' AND email IS NOT NULL AND sg_message_id IS NOT NULL
        GROUP BY email, sg_message_id
    """
    result = send_hour.send_hour_model(spark, data_dir).toArrow()
    first_opens = sql(data_dir, first_opens_sql).to_pandas()
    training_open_counts = first_opens[first_opens["past"]]["email"].value_counts()
    assert (
        collect_as_dict(result, "email", "readings") == training_open_counts.to_dict()
    )
    holdout = first_opens[~first_opens["past"]].merge(result.to_pandas(), on="email")

    def count_hits(hours):
        return ((holdout["hour"] - hours + 1) % 24 <= 2).sum()

    assert set(values(result, "best_hour")) <= set(range(24))
    assert len(holdout) < 400 or count_hits(holdout["best_hour"]) >= 1.25 * max(
        map(count_hits, range(24))
    )


def test_open_forecast_error_is_within_tolerance(spark, data_dir):
    openers_sql = f"""
        SELECT marketing_campaign_id, launched_at,
               count(DISTINCT opener) FILTER (timestamp < launched_at + INTERVAL 1 DAY) AS early_uu,
               count(DISTINCT opener) FILTER (timestamp < launched_at + INTERVAL 7 DAY) AS final_uu
        FROM (
            SELECT *, min(timestamp) FILTER (event = 'processed')
                          OVER (PARTITION BY marketing_campaign_id) AS launched_at,
                   if(event = 'open' AND timestamp >= launched_at, email, NULL) AS opener
            FROM mail_events_daily WHERE marketing_campaign_id IS NOT NULL
        )
        WHERE launched_at >= {CUT_OFF} AND launched_at < '2024-05-25' GROUP BY ALL
    """
    result = open_forecast.campaign_open_forecast(spark, data_dir).toArrow()
    assert_same_rows(result.drop(["forecast_uu"]), sql(data_dir, openers_sql))
    assert all(row["forecast_uu"] >= row["early_uu"] for row in rows(result))
    errors = [
        abs(r["forecast_uu"] / r["final_uu"] - 1)
        for r in rows(result)
        if r["final_uu"] >= 20
    ]
    assert len(errors) < 5 or np.median(errors) <= (0.12 if len(errors) >= 20 else 0.2)


def test_machine_opens_are_detected_without_hardcoded_user_agents(
    spark, sample_dir, tmp_path
):
    daily = inputs.load_daily_events(spark, sample_dir)
    is_proxy = col("useragent").contains("Proxy").eqNullSafe(True)
    events = machine_opens.build_event_features(daily)
    machine_opens.fit_machine_opens(events, str(tmp_path))

    def mean_machine_probability(open_filter):
        features = machine_opens.build_event_features(
            daily.where(open_filter | (col("event") == "delivered"))
        )
        scored = machine_opens.with_machine_probability(features, str(tmp_path))
        return scored.agg(avg("machine_probability")).first()[0]

    assert mean_machine_probability(is_proxy) > 0.9
    assert mean_machine_probability(~is_proxy) < 0.05


def test_open_rates_are_adjusted_only_for_campaigns_with_machine_opens(spark, tmp_path):
    rng = random.Random(0)
    start = at("2024-05-01")
    events = []
    for i in range(400):
        message = {"sg_message_id": str(i), "marketing_campaign_id": i % 2}
        events.append(event("delivered", start, **message))
        if i % 2:
            machine_ts = start + timedelta(seconds=rng.randint(3, 40))
            events.append(
                event("open", machine_ts, useragent=f"Fetcher/{i}", **message)
            )
        if i % 8 < 2:
            human_ts = start + timedelta(seconds=rng.lognormvariate(9, 1.5))
            events.append(
                event(
                    "open", human_ts, useragent=rng.choice([None, "Reader"]), **message
                )
            )
    result = machine_opens.machine_open_scoring(
        spark, write_data_dir(tmp_path, mail_events_daily=events)
    )
    assert collect_as_dict(result, "marketing_campaign_id", "open_rate") == {
        0: 0.25,
        1: 1.0,
    }
    assert values(result, "human_open_rate") == pytest.approx([0.25, 0.25], abs=0.02)


def test_every_open_is_stored_and_counted_as_scored_or_unscored(
    spark, awkward_dir, tmp_path
):
    rates = machine_opens.score_opens(
        inputs.load_daily_events(spark, awkward_dir), str(tmp_path)
    )
    stored = spark.read.parquet(f"{tmp_path}/opens")
    opens_sql = """
        SELECT event_date, sg_event_id, coalesce(sg_message_id IN (
            SELECT sg_message_id FROM mail_events_daily WHERE event = 'delivered'
        ), false) AS scored
        FROM mail_events_daily WHERE event = 'open'
    """
    is_scored = (
        col("machine_probability").between(0, 1).eqNullSafe(True).alias("scored")
    )
    assert_same_rows(
        stored.select("event_date", "sg_event_id", is_scored),
        sql(awkward_dir, opens_sql),
    )
    counts = tuple(rates.agg(F.sum("opens"), F.sum("unscored_opens")).first())
    assert min(counts) > 0 and counts == (
        stored.where(is_scored).count(),
        stored.where(~is_scored).count(),
    )


def test_weekly_cap_can_exceed_one_mail_per_day_for_engaged_recipient(spark, tmp_path):
    events = [
        event(
            event_type,
            at("2024-01-02") + timedelta(weeks=n // 14),
            email="keen",
            sg_message_id=str(n),
        )
        for n in range(14 * 10)
        for event_type in ("delivered", "open", "click")
    ]
    uplift = send_frequency.send_frequency_uplift(
        spark, write_data_dir(tmp_path, mail_events_daily=events)
    )
    assert values(uplift, "weekly_mails", "weekly_cap") == [(14, 15)]


def test_frequency_uplift_recovers_simulated_fatigue_effect(spark, tmp_path):
    rng, events = random.Random(0), []
    for recipient_id in range(200):
        cohort, click_probability = (
            ("keen", 0.6) if recipient_id % 2 else ("cool", 0.03)
        )
        for week in range(20):
            weekly_mails, event_time = rng.randint(1, 4), at("2024-01-02") + timedelta(
                weeks=week
            )
            for i in range(weekly_mails):
                message = {
                    "email": f"{cohort}{recipient_id}",
                    "sg_message_id": f"{week}-{i}",
                }
                clicked = rng.random() < click_probability / weekly_mails**0.5
                event_types = ["delivered", *clicked * ["open", "click"]]
                event_types += (rng.random() < 0.001 * weekly_mails) * ["unsubscribe"]
                events += [
                    event(event_type, event_time, **message)
                    for event_type in event_types
                ]
    folder = write_data_dir(tmp_path, mail_events_daily=events)
    uplift = send_frequency.send_frequency_uplift(spark, folder).toPandas()

    engaged = uplift["email"].str.startswith("keen")
    unsubscribed = uplift["email"].isin(
        {row["email"] for row in events if row["event"] == "unsubscribe"}
    )
    expected_uplift = 0.6 * (3.5**0.5 - 2.5**0.5)
    assert uplift[engaged]["extra_clicks"].mean() == pytest.approx(
        expected_uplift, abs=0.07
    )
    assert uplift[~engaged]["extra_clicks"].mean() < 0.03
    assert uplift["extra_opt_outs"].mean() == pytest.approx(
        0.001 * (3.5**2 - 2.5**2), rel=0.6
    )
    assert (uplift[unsubscribed]["weekly_cap"] == 0).all()
    caps = uplift["weekly_cap"]
    assert (
        caps[engaged & ~unsubscribed].median() > caps[~engaged & ~unsubscribed].median()
    )


def test_observed_trial_uplift_increases_with_predicted_uplift(spark, large_sample_dir):
    uplift = send_frequency.send_frequency_uplift(spark, large_sample_dir).drop(
        "weekly_mails"
    )
    outcomes = with_enrolment_outcomes(
        inputs.load_trial_enrolments(spark, large_sample_dir),
        inputs.load_trial_events(spark, large_sample_dir),
    )
    pdf = outcomes.join(uplift, "email").toPandas()
    terciles = pdf.groupby(pd.qcut(pdf["extra_clicks"], 3, labels=False))
    low, middle, high = (
        np.polyfit(t["weekly_mails"], t["clicks"], 1)[0] for _, t in terciles
    )
    assert 0 < low < middle < high and high > 2 * low


def test_frequency_uplift_covers_every_recipient(spark, awkward_dir):
    uplift = send_frequency.send_frequency_uplift(spark, awkward_dir).dropna()
    recipients_sql = """
        SELECT DISTINCT email FROM mail_events_daily
        WHERE event = 'delivered' AND email IS NOT NULL AND sg_message_id IS NOT NULL
    """
    assert_same_rows(uplift.select("email"), sql(awkward_dir, recipients_sql))


def test_open_propensity_handles_single_class_training_data(spark, tmp_path):
    events = [
        event("delivered", ts, sg_message_id=ts, email=email)
        for ts, email in [
            ("2024-01-01", "a"),
            ("2024-04-02", "a"),
            ("2024-04-03", None),
        ]
    ]
    messages = open_propensity.build_message_features(make_daily_df(spark, events))
    open_propensity.fit_open_propensity(
        messages, DEFAULT_CUT_OFF, str(tmp_path / "model")
    )
    scores = values(
        open_propensity.score_open_propensity(messages, str(tmp_path / "model")),
        "score",
    )
    assert len(scores) == 3 and all(0 < score < 0.5 for score in scores)
