"""End-to-end tests for every corpus CLI command, using synthetic texts, pages and turns as Parquet input."""

import json
import os
import shlex

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelmill.llm.__main__ import main
from modelmill.llm.queries import SENTENCEPIECE_MODEL_FILE
from tests.llm.corpus import generate_text


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that returns the parsed JSON output. ROWS expands to a file valid for any table input."""
    columns = {
        **dict.fromkeys(["doc_id", "item_id", "page_id", "conv_id", "turn"], [1, 2, 3]),
        **dict.fromkeys(
            ["text", "html"], [generate_text(0, 14), generate_text(0, 14), "short"]
        ),
        "lang": ["en"] * 3,
        "role": ["user"] * 3,
        "url": ["https://a.test/", "https://b.test/", None],
    }
    pq.write_table(pa.table(columns), tmp_path / "rows.parquet")
    (tmp_path / "rules.csv").write_text("block,b.test,/\n")

    def run_command(command_line):
        main(
            shlex.split(
                command_line.replace("ROWS", "HERE/rows.parquet").replace(
                    "HERE", str(tmp_path)
                )
            )
        )
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.mark.parametrize(
    ("command_line", "column", "expected"),
    [
        (
            "filter-urls --pages ROWS --rules HERE/rules.csv",
            "verdict",
            ["allow", "allow", "block"],
        ),
        ("identify-languages --documents ROWS --labelled ROWS", "language", ["en"] * 3),
        (
            "drop-copies --documents ROWS --index HERE/index --buckets 2",
            "doc_id",
            [1, 3],
        ),
        ("drop-near-copies --documents ROWS", "doc_id", [1, 3]),
        ("remove-passages --documents ROWS", "n_removed", [0, 0, 14]),
        ("decontaminate --documents ROWS --benchmark ROWS", "doc_id", [3]),
        (
            "score --documents ROWS --learn-from 'doc_id = 3' --order 1",
            "n_known",
            [1, 1, 2],
        ),
        ("encode --documents ROWS --model MODEL --samples 1", "round_trip", [True] * 3),
        ("format-pairs --chosen ROWS --rejected ROWS", "status", ["identical"] * 3),
    ],
)
def test_command_writes_expected_output(run, command_line, column, expected):
    resolved_command = command_line.replace(
        "MODEL", os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)
    )
    assert (
        sorted(
            pq.read_table(run(f"{resolved_command} --destination HERE/out")["result"])[
                column
            ].to_pylist()
        )
        == expected
    )


def test_shard_command_creates_store_and_reduces_shard_count(run):
    initial_summary = run(
        "shard --store HERE/store --documents ROWS --shards 2 --slots 64"
    )
    assert sorted(initial_summary["shard_bytes"]) == [
        len(generate_text(0, 14)) + 1,
        len(generate_text(0, 14)) + len("short") + 2,
    ]
    assert run("shard --store HERE/store --shards 1") == {
        "version": 3,
        "shard_bytes": [sum(initial_summary["shard_bytes"])],
    }
