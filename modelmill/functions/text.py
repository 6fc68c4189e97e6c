"""Text tokenisation and token ID encoding."""

import string
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    arrow_udf,
    concat,
    lit,
    split,
    translate,
)

PADDING_ID = 0
UNKNOWN_ID = 1
FIRST_TOKEN_ID = 2


def tokenise(text: Column) -> Column:
    """Lowercase A-Z, remove ASCII punctuation and split on ASCII whitespace."""
    source_chars = string.ascii_uppercase + string.whitespace
    replacement_chars = string.ascii_lowercase + " " * len(string.whitespace)
    # Characters without a replacement are deleted.
    normalised = translate(text, source_chars + string.punctuation, replacement_chars)
    return array_remove(split(normalised, " "), "")


def token_ids(tokens: Column, vocabulary: Sequence[str]) -> Column:
    """Map each token to its ID. `vocabulary` lists the known tokens in ID order.

    A hash lookup on Arrow batches keeps each document in its row. A join would have to shuffle every
    token to reassemble the documents.
    """
    vocabulary_array = pa.array(vocabulary, pa.string())

    @arrow_udf("array<int>")
    def lookup_token_ids(token_lists: pa.Array) -> pa.Array:
        indices = pc.index_in(token_lists.values, value_set=vocabulary_array)
        ids = pc.add(indices, pa.scalar(FIRST_TOKEN_ID, pa.int32())).fill_null(
            UNKNOWN_ID
        )
        return pa.ListArray.from_arrays(token_lists.offsets, ids)

    return lookup_token_ids(tokens)


def vectorise(text: Column, vocabulary: Sequence[str], length: int) -> Column:
    """Encode text as a sequence of token IDs for model input, truncated or right-padded to `length`."""
    ids = token_ids(F.slice(tokenise(text), 1, length), vocabulary)
    return F.slice(concat(ids, array_repeat(lit(PADDING_ID), length)), 1, length)
