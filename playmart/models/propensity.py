"""Propensity models for user lapse (churn) and upgrade.

Both models train on snapshots at earlier cutoffs whose label windows end by the prediction cutoff.
Events on or after the prediction cutoff are used only for evaluation.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from playmart.functions.events import (
    CLOSE_ACCOUNT_PAGE,
    FREE_LEVEL,
    OFFER_PAGE,
    PAID_LEVEL,
    UPGRADE_PAGE,
    has_plausible_time,
)
from playmart.functions.time import DAY_MS, epoch_ms, epoch_period_index
from playmart.models.classifier import area_under_roc, fit_and_score
from playmart.models.tracking import report
from playmart.operators.dedup import deduplicate_by_fingerprint
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

# Training cutoff offsets, in days before the latest cutoff with a complete label window.
TRAINING_LAGS = (0, 7, 14, 21)

_ACTIVITY_FEATURES = {
    "idle": "log1p(idle_days)",
    "habit": "ln(active_days / (known_days + 7))",
    "recent_habit": "log1p(recent_days)",
    "missed_visits": "log1p(idle_days * active_days / (known_days - idle_days + 7))",
    "closed": "double(closings > 0)",
}
LAPSE_FEATURES = {**_ACTIVITY_FEATURES, "pays": f"double(level <=> '{PAID_LEVEL}')"}
UPGRADE_FEATURES = {
    **_ACTIVITY_FEATURES,
    "offer_rate": "ln((offers + 0.5) / (free_events + 40))",
    "offers_seen": "log1p(offers)",
    "upgraded_before": "double(upgrades > 0)",
}


def predict_lapse(
    warehouse: Warehouse, events: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict the probability that each user seen before `cutoff` has no events in the horizon."""
    users = _build_user_snapshots(events, cutoff, horizon_days)
    users = users.withColumn("label", col("later_events") == 0)
    scored = _score_users(warehouse, "listener_lapse", users, LAPSE_FEATURES)
    report(
        warehouse, "listener_lapse", auc=area_under_roc(scored, "probability", "label")
    )
    return scored.selectExpr("user_id", "last_ts", "label AS lapsed", "probability")


def predict_upgrade(
    warehouse: Warehouse, events: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Predict the probability that each free-tier user at `cutoff` upgrades within the horizon."""
    users = _build_user_snapshots(events, cutoff, horizon_days).filter(
        col("level") == FREE_LEVEL
    )
    users = users.withColumn("label", col("later_upgrades") > 0)
    scored = _score_users(warehouse, "upgrade", users, UPGRADE_FEATURES)
    report(
        warehouse,
        "upgrade",
        auc=area_under_roc(scored, "probability", "label"),
        baseline_auc=area_under_roc(scored, "events", "label"),
    )
    return scored.selectExpr(
        "user_id", "events AS past_events", "label AS upgraded", "probability"
    )


def _score_users(
    warehouse: Warehouse, model_name: str, users: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    dataset = materialize(
        users.withColumns({key: F.expr(sql) for key, sql in features.items()})
    )
    train_df = dataset.filter("lag > 0")
    test_df = dataset.filter("lag = 0")
    return materialize(
        fit_and_score(warehouse, model_name, train_df, test_df, list(features))
    )


def _build_user_snapshots(
    events: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Aggregate each user's history and outcomes at `cutoff` (`lag` 0) and each training cutoff."""
    page = col("page")
    count_exprs = {
        "events": count("*"),
        "free_events": count_if(col("level") == FREE_LEVEL),
        "offers": count_if(page == OFFER_PAGE),
        "upgrades": count_if(page == UPGRADE_PAGE),
        "closings": count_if(page == CLOSE_ACCOUNT_PAGE),
    }
    daily_activity = (
        deduplicate_by_fingerprint(
            events.dropna(subset=["user_id", "ts"]), "user_id", "ts", "page", "level"
        )
        .groupBy("user_id", epoch_period_index("ts", DAY_MS).alias("day"))
        .agg(
            F.max("ts").alias("last_ts"),
            bool_and(has_plausible_time()).alias("plausible"),
            F.max(when(isnotnull("level"), struct("ts", "level"))).alias("tier"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    lags = [0, *(horizon_days + lag for lag in TRAINING_LAGS)]
    age_days = epoch_ms(cutoff) // DAY_MS - col("lag") - col("day")
    past_only = "FILTER (WHERE age > 0)"
    agg_exprs = {
        **{name: f"sum({name}) {past_only}" for name in count_exprs},
        "last_ts": f"max(last_ts) {past_only}",
        "level": f"(max(tier) {past_only}).level",
        "idle_days": f"min(age) {past_only}",
        # Ignore implausible timestamps so that a reset device clock does not inflate tenure.
        "known_days": f"coalesce(max(age) FILTER (WHERE age > 0 AND plausible), min(age) {past_only})",
        "active_days": "count_if(age > 0)",
        "recent_days": f"round(sum(exp(-age / 14)) {past_only}, 6)",
        "later_events": "sum(IF(age <= 0, events, 0))",
        "later_upgrades": "sum(IF(age <= 0, upgrades, 0))",
    }
    return (
        daily_activity.withColumn("lag", explode(lit(lags)))
        .withColumn("age", age_days)
        .filter(col("age") > -horizon_days)
        .groupBy("user_id", "lag")
        .agg(*(F.expr(sql).alias(name) for name, sql in agg_exprs.items()))
        .filter("active_days > 0")
    )
