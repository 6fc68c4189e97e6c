"""Tests for word tokenization and fingerprinting."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from modelmill.llm import ragged
from modelmill.llm.words import split_words
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none()
    | st.text("ab \t\n\x1c\x00é\u00a0", max_size=90)
    | st.text("ab", min_size=60, max_size=70)
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_fingerprints_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [
        words.content[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    fingerprints = words.fingerprints().tolist()
    assert (
        len(set(zip(expected, fingerprints)))
        == len(set(expected))
        == len(set(fingerprints))
    )


def test_rebatches_by_size_and_row_count_without_splitting_texts():
    batch = pa.record_batch(
        {"text": ["a" * 30, "b" * 500, None, "c" * 60, "d" * 60] + [""] * 5000}
    )
    output_batches = list(ragged.rebatch_by_text_size([batch], 100))
    assert pa.Table.from_batches(output_batches) == pa.Table.from_batches([batch])
    assert [len(output_batch) for output_batch in output_batches[:2]] == [2, 3] and max(
        map(len, output_batches)
    ) <= ragged.SLICE_ROWS
