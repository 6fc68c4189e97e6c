"""Helpers for building small synthetic corpora with edge-case rows."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from modelmill.session import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "_key",
        "turn",
        "version",
        "block",
        "size",
        "digest",
        "node",
        "kept",
        "score",
        "label",
        "language",
    ),
    *(
        "n_words",
        "seed",
        "sample",
        "item_id",
        "training",
        "length",
        "component",
        "dotted.name",
    ),
)


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows(
    long_text_words: int = 120_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, duplicate rows, duplicate IDs and null IDs."""
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\v\f "),
        (-2, "ÉCOLE école\u00a0İ 漢字 😀 \x00 end"),
        (-1, "x" * 5000),
        (2**62, generate_text("long", long_text_words)),
        (9001, generate_text("twice", 30)),
        (9001, generate_text("twice", 30)),
        (9002, generate_text("one of two", 30)),
        (9002, generate_text("two of two", 30)),
        (None, generate_text("twice", 30)),
        (None, generate_text("nameless", 30)),
        (None, None),
    ]


def documents(
    spark, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns that collide with the operators' internal names."""
    extra_cols = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return create_local_df(spark, rows, schema).coalesce(2).select("*", *extra_cols)


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
