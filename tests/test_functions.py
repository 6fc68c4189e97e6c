"""Tests for column functions against hand-computed expected values."""

import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, concat, lit, map_keys, repeat, sort_array

from modelmill.functions import arrays, json_values, naming, numbers, pixels, text
from modelmill.session import create_local_df


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, value_type, *values):
        df = create_local_df(
            spark, [(value,) for value in values], f"value {value_type}"
        )
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply_to_values


def test_all_finite_is_false_for_null_empty_and_non_finite_inputs(apply):
    invalid_arrays = [
        [1.0, invalid_value] for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    assert (
        apply(
            arrays.all_finite, "array<float>", [1.0, -3e38], None, [], *invalid_arrays
        )
        == [True] + [False] * 6
    )


def test_argmax_returns_first_index_on_ties(apply):
    assert apply(
        arrays.argmax, "array<float>", [0.1, 0.7, 0.7], [-0.0, 0.0], [-5.0]
    ) == [1, 0, 0]


def test_one_hot(apply):
    assert apply(lambda index: arrays.one_hot(index, 3), "int", 0, 2, None) == [
        [1, 0, 0],
        [0, 0, 1],
        None,
    ]


def test_log_loss_is_finite_for_zero_probability(apply):
    assert apply(numbers.log_loss, "double", 0.0, 0.5) == pytest.approx(
        [-math.log(1e-7), math.log(2)]
    )


def test_as_number_is_null_for_non_numeric_values_and_invalid_documents(spark):
    json_strings = ['{"a": 1}', '{"a": 2.5e0}', '{"a": "1"}', '{"a": true}']
    json_strings += ['{"a": 1} x', '[{"a": 1}]', '{"a": NaN}', '{"a": 1,}']
    parsed_df = json_values.with_parsed_json(
        create_local_df(spark, zip(json_strings), "text string"),
        "document",
        col("text"),
    )
    actual = [
        row[0]
        for row in parsed_df.select(
            json_values.as_number(col("document")["a"])
        ).collect()
    ]
    assert actual == [1.0, 2.5] + [None] * 6


@pytest.mark.parametrize(
    ("before", "filling", "count", "after"),
    [
        ('{"a": "', "x", 21_000_000, '"}'),
        ('{"', '\\"', 60_000, '": 1}'),
        ('{"a": 0.', "1", 2000, "}"),
    ],
)
def test_oversized_valid_json_raises_instead_of_parsing_as_null(
    spark, before, filling, count, after
):
    def parse_with_suffix(suffix):
        long_text = concat(
            lit(before), repeat(lit(filling), col("id").cast("int")), lit(suffix)
        )
        return json_values.with_parsed_json(
            spark.range(count, count + 1), "document", long_text
        )

    assert parse_with_suffix(after[:-1]).filter("document IS NULL").count() == 1
    with pytest.raises(PySparkException, match=f'"id":{count}.* is too large'):
        parse_with_suffix(after).filter("document IS NULL").count()


def test_json_with_duplicate_keys_is_parsed(spark):
    parsed_df = json_values.with_parsed_json(
        spark.range(1), "document", lit('{"a": 1, "a": 2, "b": 3}')
    )
    assert parsed_df.select(sort_array(map_keys("document"))).first()[0] == ["a", "b"]


def test_slugs_keep_inner_hyphens(apply):
    assert apply(naming.slug, "string", "  My__Job (2)!", "a - b", "!!", None) == [
        "my-job-2",
        "a---b",
        "",
        None,
    ]


def test_run_name_preserves_timestamp_in_dst_gap(apply):
    dst_gap_time = datetime(2017, 3, 12, 2, 30, 5, 9)
    assert apply(
        lambda start: naming.run_name(lit("Job"), start), "timestamp_ntz", dst_gap_time
    ) == ["job-20170312023005"]


def test_uri_parts(apply):
    def split_uri(uri):
        return array(
            naming.uri_scheme(uri), naming.uri_bucket(uri), naming.uri_key(uri)
        )

    actual = apply(split_uri, "string", "s://b/k/l/", "s://b/", "/k")
    assert actual == [["s", "b", "k/l"], ["s", "b", None], [None, "", "k"]]


def test_tokenise_normalises_only_ascii_characters(apply):
    tokens = apply(
        text.tokenise,
        "string",
        "Foo.bar() \t\u00c9T\u00c9\r\nno\u00a0break",
        "?! ",
        None,
    )
    assert tokens == [["foobar", "\u00c9t\u00c9", "no\u00a0break"], [], None]


def test_token_ids_are_padded_or_truncated_to_length(apply):
    ids = apply(
        lambda body: text.vectorise(body, ["b", "a"], 3), "string", "A", "a x b a", ""
    )
    assert ids == [[3, 0, 0], [3, 1, 2], [0, 0, 0]]


def test_flip_horizontal_preserves_row_and_channel_order(apply):
    flipped = apply(
        lambda image: pixels.flip_horizontal(image, lit(2)),
        "array<smallint>",
        list(range(12)),
    )
    assert flipped == [[3, 4, 5, 0, 1, 2, 9, 10, 11, 6, 7, 8]]
