"""Tests for weekly retraining of the purchase model."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from modelmill.errors import SettingsError
from modelmill.plans.weekly import retrain_weekly
from modelmill.queries.sessions import weekly_retrain
from tests.support import collect_rows, read_table_rows, table


def _make_session_rows(suffix, *pageviews_and_purchases):
    session_totals = [
        {"pageviews": pageviews, "transactions": transactions}
        for pageviews, transactions in pageviews_and_purchases
    ]
    return [{"suffix": suffix, "totals": totals} for totals in session_totals]


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_weekly_model_is_trained_on_prior_data_and_compared_to_incumbent(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    suffixes = [row["suffix"] for row in read_table_rows(data_dir, "web_sessions")]
    runs = collect_rows(weekly_retrain(spark, data_dir).orderBy("run_day"))
    week_starts = [
        f"{date(2017, 6, 26) + timedelta(weeks=week):%Y%m%d}" for week in range(10)
    ]
    assert [run["run_day"] for run in runs] == week_starts[1:]
    incumbent_au_roc = None
    for eval_start, run in zip(week_starts, runs):
        assert run["train_rows"] == sum(
            "20160801" <= suffix < eval_start for suffix in suffixes
        )
        assert run["eval_rows"] == sum(
            eval_start <= suffix < run["run_day"] for suffix in suffixes
        )
        assert run["eval_rows"] < 1000 or run["au_roc"] >= 0.75
        assert run["incumbent_au_roc"] == incumbent_au_roc
        assert run["accepted"] == (
            incumbent_au_roc is None
            or (run["au_roc"] is not None and run["au_roc"] >= incumbent_au_roc)
        )
        incumbent_au_roc = run["au_roc"] if run["accepted"] else incumbent_au_roc


def test_backfill_skips_completed_weeks_and_exports_only_accepted_models(
    spark, workspace
):
    historical_rows = _make_session_rows(
        "20170101", *[(1, None), (2, None), (3, 1), (4, None), (8, 1)] * 9
    )
    weekly_rows = _make_session_rows(
        "20170627", (1, None), (9, 1)
    ) + _make_session_rows("20170704", (9, None), (1, 1))
    first_monday = date(2017, 7, 3)
    last_monday = date(2017, 7, 17)
    assert (
        retrain_weekly(
            workspace,
            table(spark, "web_sessions", historical_rows + weekly_rows),
            first_monday,
        ).count()
        == 1
    )

    new_rows = _make_session_rows("20170628", (5, 1)) + _make_session_rows(
        "20170711", (2, None), (7, 1)
    )
    sessions_df = table(spark, "web_sessions", historical_rows + weekly_rows + new_rows)
    runs_df = retrain_weekly(workspace, sessions_df, first_monday, last_monday)
    assert sorted(
        runs_df.select("run_day", "eval_rows", "au_roc", "accepted").collect()
    ) == [
        ("20170703", 2, 1.0, True),
        ("20170710", 2, 0.0, False),
        ("20170717", 2, 1.0, True),
    ]
    exports_dir = Path(workspace.path("exports", "weekly-purchase"))
    assert sorted(
        str(version_dir.relative_to(exports_dir))
        for version_dir in exports_dir.glob("*/*")
    ) == ["20170703/1", "20170717/1"]


def test_non_monday_run_date_raises(spark, workspace):
    with pytest.raises(SettingsError, match="Mondays"):
        retrain_weekly(workspace, table(spark, "web_sessions", []), date(2017, 7, 4))
