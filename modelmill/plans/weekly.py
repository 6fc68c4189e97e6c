"""Retrain the purchase model every Monday, and export it only if it is at least as good as the incumbent.

Each Monday's model is evaluated on the preceding week and trained on all shards before that week.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from modelmill.errors import SettingsError
from modelmill.functions.arrays import constant_array
from modelmill.learning.linear import LinearModels
from modelmill.learning.linear_fit import (
    DEFAULT_L2,
    count_labels_by_features,
    fit_logistic,
)
from modelmill.operators.gates import is_accepted
from modelmill.operators.ordering import with_searchsorted_index
from modelmill.operators.ranking import auc_metrics, summed_counts
from modelmill.operators.sessions import (
    SESSION_FEATURES,
    TRAIN_WINDOW,
    purchase_label,
    session_features,
)
from modelmill.plans.linear import MODEL
from modelmill.plans.workspace import Workspace
from modelmill.session import run_concurrently, create_local_df
from modelmill.sources.models import ModelStore
from modelmill.sources.registers import UpsertTable
from modelmill.storage import checkpoint

WEEK = timedelta(days=7)
RUN_TABLE_SCHEMA = """
    run_day string, train_rows bigint, eval_rows bigint, au_roc double, incumbent_au_roc double, accepted boolean"""


def _date_suffix(day: date) -> str:
    return f"{day:%Y%m%d}"


def mondays_between(first: date, last: date) -> list[date]:
    """Return all Mondays from `first` to `last`, inclusive."""
    if first.weekday() or last.weekday() or last < first:
        raise SettingsError(f"{first} and {last} must be Mondays, in that order")
    return [first + WEEK * week for week in range((last - first) // WEEK + 1)]


@dataclass(frozen=True)
class _Candidate:
    train_rows: int
    eval_rows: int
    model: LinearModels | None = None
    au_roc: float | None = None


def is_required_shard(first_monday: date, last_monday: date, train_from: str) -> Column:
    """Return a predicate matching the shards needed for training or evaluation on any Monday in the range."""
    suffix = col("suffix")
    return (suffix >= min(train_from, _date_suffix(first_monday - WEEK))) & (
        suffix < _date_suffix(last_monday)
    )


def _weekly_cells(sessions: DataFrame, train_from: str, days: list[date]) -> DataFrame:
    """Count labels by features and `week`: n for the week preceding days[n], and -1 for anything before week 0.

    This lets a multi-week backfill scan the sessions only once.
    """
    starts = [_date_suffix(day - WEEK) for day in days]
    suffix = col("suffix")
    in_range = sessions.filter(is_required_shard(days[0], days[-1], train_from))
    bucketed = with_searchsorted_index(
        in_range, "weeks_begun", constant_array(starts, "string"), suffix, len(starts)
    )
    week = (col("weeks_begun") - 1).alias("week")
    trainable = (suffix >= train_from).alias("trainable")
    features_df = bucketed.select(
        week, trainable, purchase_label(), *session_features()
    )
    return count_labels_by_features(
        features_df, ("week", "trainable", *SESSION_FEATURES.names)
    )


def _train_candidate(counts_df: DataFrame, week: int, name: str) -> _Candidate:
    in_training = col("trainable") & (col("week") < week)
    in_evaluation = col("week") == week
    split_totals = (
        counts_df.filter(in_training | in_evaluation)
        .groupBy(in_evaluation)
        .agg(*summed_counts())
        .collect()
    )
    label_counts = {is_evaluation: counts for is_evaluation, *counts in split_totals}
    train_counts = label_counts.get(False, [0, 0])
    eval_counts = label_counts.get(True, [0, 0])
    if not all(train_counts):
        return _Candidate(sum(train_counts), sum(eval_counts))
    train_df = (
        counts_df.filter(in_training)
        .groupBy(*SESSION_FEATURES.names)
        .agg(*summed_counts())
    )
    model = fit_logistic(checkpoint(train_df), SESSION_FEATURES, name, DEFAULT_L2).model
    metrics = auc_metrics(
        model.margin_cases(counts_df.filter(in_evaluation)), MODEL
    ).first()
    return _Candidate(
        sum(train_counts), sum(eval_counts), model, metrics.au_roc if metrics else None
    )


def retrain_weekly(
    workspace: Workspace,
    sessions: DataFrame,
    first_monday: date,
    last_monday: date | None = None,
    model_name: str = "weekly-purchase",
    train_from: str = TRAIN_WINDOW[0],
    parallelism: int = 10,
) -> DataFrame:
    """Retrain for one Monday or backfill several, and return the run table.

    Mondays already in the run table are skipped, so rerunning after an interruption resumes from
    the first incomplete week. Models are trained concurrently, then accepted or rejected in date order.
    """
    spark = workspace.spark
    days = mondays_between(first_monday, last_monday or first_monday)
    run_table = UpsertTable(
        spark, workspace.path("weekly", model_name), RUN_TABLE_SCHEMA, ["run_day"]
    )
    decisions = {
        row.run_day: (row.accepted, row.au_roc) for row in run_table.read().collect()
    }
    pending = [
        week for week, day in enumerate(days) if _date_suffix(day) not in decisions
    ]
    if not pending:
        return run_table.read()

    counts = _weekly_cells(sessions, train_from, days)
    export_store = ModelStore(spark, workspace.path("exports", model_name))
    candidates = run_concurrently(
        spark,
        lambda week: _train_candidate(counts, week, model_name),
        pending,
        parallelism,
    )
    for week, candidate in zip(pending, candidates, strict=True):
        run_day = _date_suffix(days[week])
        previous_aucs = [
            auc
            for day, (accepted, auc) in sorted(decisions.items())
            if accepted and day < run_day
        ]
        incumbent_auc = previous_aucs[-1] if previous_aucs else None
        accepted = is_accepted(spark, candidate.au_roc, incumbent_auc)
        if accepted and candidate.model:
            export_store.save(
                run_day,
                candidate.model,
                replace=True,
                evaluation={"auRoc": candidate.au_roc},
            )
        result = (
            run_day,
            candidate.train_rows,
            candidate.eval_rows,
            candidate.au_roc,
            incumbent_auc,
            accepted,
        )
        run_table.upsert(create_local_df(spark, [result], RUN_TABLE_SCHEMA))
        decisions[run_day] = (accepted, candidate.au_roc)
    return run_table.read()
