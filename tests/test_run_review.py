"""Test quality gates and the review of stored run results. JSON inputs are synthetic, some intentionally malformed."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from modelmill.errors import DataError
from modelmill.operators import gates, run_results
from modelmill.plans import review
from modelmill.queries import runs
from tests.support import index_by_key, read_table_rows, table


@pytest.mark.parametrize(
    ("metric", "incumbent", "greater_is_better", "accepted"),
    [
        (None, None, True, True),
        (0.1, None, True, True),
        (None, 0.0, True, False),
        (0.5, 0.5, True, True),
        (0.5, 0.5, False, True),
        (0.4, 0.5, True, False),
        (0.4, 0.5, False, True),
    ],
)
def test_challenger_gate(spark, metric, incumbent, greater_is_better, accepted):
    assert gates.is_accepted(spark, metric, incumbent, greater_is_better) is accepted


def test_threshold_gate(spark):
    cases = {
        '{"auPrc": 0.9, "logLoss": 99}': ("true", []),
        '{"auRoc": 0.9, "auPrc": 0.95}': ("false", ["auPrc", "auRoc"]),
        '{"auprc": 1}': ("true", []),
        '{"auRoc": "0.1"}': ("error", None),
        '{"auRoc": 0.1': ("error", None),
    }
    evaluations = ['{"auPrc": 0.9, "auRoc": 0.8}', '{"auPrc": 1, "auRoc": 1}']
    rows = [
        {"run_id": i, "thresholds_json": text, "evaluations": evaluations}
        for i, text in enumerate(cases)
    ]
    decisions = sorted(
        gates.threshold_decisions(table(spark, "training_runs", rows)).collect()
    )
    assert [(row.decision, row.failed_metrics) for row in decisions] == list(
        cases.values()
    )


def test_review_writes_results_and_lists_only_accepted_models(spark, workspace):
    results = [
        '{"accuracy": 0.6}',
        '{"accuracy": 0.5}',
        '{"accuracy": 0.',
        '{"accuracy": 0.6}',
    ]
    base_row = {
        "job_name": "nightly",
        "metric_name": "accuracy",
        "confusion_json": '{"labels": ["a"], "matrix": [[4]]}',
    }
    rows = [
        {
            **base_row,
            "run_id": day,
            "started_at": datetime(2017, 1, day),
            "test_json": text,
            "model_uri": f"model-{day}",
        }
        for day, text in enumerate(results, start=1)
    ]
    run = workspace.new_run("review")
    table_names = review.review_runs(run, table(spark, "training_runs", rows))
    outputs = {name: spark.read.parquet(run.path(name)) for name in table_names}
    assert sorted(outputs["export_list"].collect()) == [(1, "model-1"), (4, "model-4")]
    assert dict(
        outputs["decisions"].select("run_id", "incumbent_run_id").collect()
    ) == {1: None, 2: 1, 3: 1, 4: 1}
    assert outputs["unreadable_documents"].collect() == [(3, "test", results[2])]
    assert (outputs["confusion_cells"].count(), outputs["final_values"].count()) == (
        4,
        3,
    )


def test_report_csv_header_uses_original_metric_names(spark, tmp_path):
    runs_df = table(
        spark,
        "training_runs",
        [{"run_id": 1, "report_json": '{"a,b": {"f1-score": 0.5}, "accuracy": 1}'}],
    )
    review.write_report_table(runs_df, str(tmp_path / "out"))
    (part_file,) = Path(tmp_path).glob("out/*.csv")
    assert (
        part_file.read_text()
        == 'run_id,key,precision,recall,f1-score,support\n1,"a,b",,,0.5,\n'
    )


def test_strict_mode_raises_on_invalid_boolean_flag(spark):
    runs_df = table(
        spark, "training_runs", [{"run_id": 1, "run_args": ["--test-run", "maybe"]}]
    )
    with pytest.raises(DataError, match="maybe"):
        run_results.smoke_test_flags(runs_df, strict=True)


def _parse_evaluations(evaluations):
    try:
        document = json.loads(evaluations[0])
    except (TypeError, IndexError, ValueError):
        return {}
    return document if isinstance(document, dict) else {}


def test_evaluation_metrics_preserve_json_values(spark, data_dir):
    expected = {
        (run["run_id"], key): value
        for run in read_table_rows(data_dir, "training_runs")
        for key, value in _parse_evaluations(run["evaluations"]).items()
        if key != "confidenceMetrics"
    }
    actual = index_by_key(
        runs.evaluation_metrics_text(spark, data_dir), "run_id", "metric"
    )
    assert {
        key: json.loads(row["value_json"]) for key, row in actual.items()
    } == expected
    expected_numbers = {
        key: float(value) if type(value) in (int, float) else None
        for key, value in expected.items()
    }
    assert {key: row["value_number"] for key, row in actual.items()} == expected_numbers
