"""Model selection: fit candidate models and select the best one on the validation split."""

import math
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from modelmill.errors import require_positive
from modelmill.session import run_concurrently, create_local_df


@dataclass(frozen=True)
class Budget:
    """Stopping criteria for a search: a trial limit, a time limit, or `patience` trials without improvement.

    Trials run concurrently in batches of `at_once`. The time limit and patience are checked between batches.
    """

    trials: float = math.inf
    seconds: float = math.inf
    patience: float = math.inf
    at_once: int = 6

    def __post_init__(self) -> None:
        require_positive(**vars(self))


@dataclass(frozen=True)
class Trial:
    """A fitted candidate. `metric` is None if there was no validation data."""

    trial_id: int
    description: str
    model: Any
    metric: float | None


def select_best_trial(trials: Sequence[Trial], greater_is_better: bool = True) -> Trial:
    """Return the trial with the best metric, choosing the earliest on ties or if no trial has a metric."""
    sign = -1 if greater_is_better else 1
    return min(
        trials,
        key=lambda trial: (
            trial.metric is None,
            sign * (trial.metric or 0.0),
            trial.trial_id,
        ),
    )


def search(
    spark: SparkSession,
    candidates: Mapping[str, Any],
    fit_and_evaluate: Callable[[Any], tuple[Any, float | None]],
    greater_is_better: bool = True,
    budget: Budget = Budget(),
) -> list[Trial]:
    """Run the candidates, keyed by description, in order. `fit_and_evaluate` returns a fitted model and its metric."""
    deadline = time.monotonic() + budget.seconds
    pending = [
        description
        for index, description in enumerate(candidates)
        if index < budget.trials
    ]
    trials: list[Trial] = []
    while pending:
        batch, pending = pending[: budget.at_once], pending[budget.at_once :]
        results = run_concurrently(
            spark,
            fit_and_evaluate,
            [candidates[description] for description in batch],
            budget.at_once,
        )
        for description, (model, metric) in zip(batch, results, strict=True):
            trials.append(Trial(len(trials), description, model, metric))
        trials_since_best = (
            trials[-1].trial_id - select_best_trial(trials, greater_is_better).trial_id
        )
        if trials_since_best >= budget.patience or time.monotonic() >= deadline:
            break
    return trials


def build_leaderboard(
    spark: SparkSession,
    trials: Sequence[Trial],
    metric_name: str,
    selected_trial: Trial,
) -> DataFrame:
    """Return one row per trial with its validation metric and whether it was selected."""
    rows = [
        (
            trial.trial_id,
            trial.description,
            metric_name,
            trial.metric,
            trial is selected_trial,
        )
        for trial in trials
    ]
    schema = "trial_id int, description string, metric string, metric_value double, chosen boolean"
    return create_local_df(spark, rows, schema)
