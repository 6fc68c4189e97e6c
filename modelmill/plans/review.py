"""Job that reviews the run history and selects models for export."""

from pyspark.sql import DataFrame

from modelmill.operators import gates, run_results
from modelmill.plans.workspace import Run
from modelmill.sources.exports import ExportFormat, export_table, read_export


def review_runs(run: Run, runs: DataFrame) -> dict[str, DataFrame]:
    """Write each run's results as tables, compare it with its incumbent and list the models to export.

    Returns the written tables by name.
    """
    challengers, results = run_results.read_results(runs, *gates.CHALLENGER_COLUMNS)
    tables = run.write_all(
        {"decisions": gates.review_decisions(challengers), **results}
    )
    accepted = tables["decisions"].filter("accepted").select("run_id", "model_uri")
    return {**tables, "export_list": run.write("export_list", accepted)}


def write_report_table(runs: DataFrame, folder: str) -> DataFrame:
    """Export the stored report rows as CSV with their original keys as headers, then read them back."""
    column_mapping = {"entry": "key", **run_results.REPORT_KEYS}
    report_df = run_results.report_rows(runs)
    export_table(
        report_df.withColumnsRenamed(column_mapping), folder, ExportFormat("csv")
    )
    return read_export(runs.sparkSession, folder).toDF(*report_df.columns)
