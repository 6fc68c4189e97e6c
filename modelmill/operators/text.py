"""Vocabularies and token statistics for text corpora."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    posexplode,
    row_number,
    when,
)

from modelmill.functions.text import (
    FIRST_TOKEN_ID,
    UNKNOWN_ID,
    token_ids,
    tokenise,
    vectorise,
)
from modelmill.operators.examples import (
    QUESTION_CLASSES,
    is_ok,
    parse_and_materialise,
    validate_parsed_text_lines,
)
from modelmill.operators.splits import TRAINING
from modelmill.session import create_local_df
from modelmill.sources.manifests import TEXT_CLASS, parse_well_formed_items

# Default vocabulary size (including the two reserved ids) and model input length.
VOCABULARY_SIZE = 10_000
SEQUENCE_LENGTH = 250
UNKNOWN_TOKEN = "[UNK]"


def tokenise_texts(texts: DataFrame) -> DataFrame:
    """Return the `tokens` and `token_count` of every text with a non-null body."""
    tokens = texts.dropna(subset="body").select(
        "uri", tokenise(col("body")).alias("tokens")
    )
    return tokens.withColumn("token_count", F.size("tokens"))


def training_texts(
    lines: DataFrame, texts: DataFrame, classes: Sequence[str] = QUESTION_CLASSES
) -> DataFrame:
    """Return one row per training text and `label`, with the manifest line count as `copies`.

    Lines are aggregated first, so a heavily duplicated text is joined and tokenised only once.
    """
    return _deduplicate_with_counts(
        parse_well_formed_items(lines.filter(col("ml_use") == TRAINING), TEXT_CLASS),
        texts,
        classes,
    )


def _deduplicate_with_counts(
    items: DataFrame, texts: DataFrame, classes: Sequence[str]
) -> DataFrame:
    line_counts = (
        items.filter(col("label").isin(*classes))
        .groupBy("uri", "label")
        .agg(count("*").alias("copies"))
    )
    return (
        texts.dropna(subset="body")
        .join(line_counts, "uri")
        .select("label", "copies", "body")
    )


def _top_tokens(counts: DataFrame, count_column: str, size: int) -> DataFrame:
    """Assign ids to the most frequent tokens. The unpartitioned window runs only on the top-k rows."""
    by_frequency = (desc(count_column), asc("token"))
    token_id = row_number().over(Window.orderBy(*by_frequency)) + (FIRST_TOKEN_ID - 1)
    return (
        counts.orderBy(*by_frequency)
        .limit(size - FIRST_TOKEN_ID)
        .select("token", token_id.alias("token_id"), count_column)
    )


def learn_vocabulary(training_df: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return `token`, `token_id` and `occurrences` for the most frequent tokens in the untruncated training texts."""
    tokens = training_df.select("copies", explode(tokenise(col("body"))).alias("token"))
    return _top_tokens(
        tokens.groupBy("token").agg(F.sum("copies").alias("occurrences")),
        "occurrences",
        size,
    )


def tokens_in_id_order(vocabulary: DataFrame) -> list[str]:
    """Collect a learned vocabulary into the token list stored with a model. Its size is bounded by construction."""
    return [
        token for _, token in sorted(vocabulary.select("token_id", "token").collect())
    ]


def vectorise_examples(
    lines: DataFrame,
    texts: DataFrame,
    classes: Sequence[str] = QUESTION_CLASSES,
    size: int = VOCABULARY_SIZE,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode each valid example as fixed-length `token_ids` using the training vocabulary. Lines are parsed once."""
    parsed = parse_and_materialise(lines, TEXT_CLASS).filter("well_formed")
    training_df = _deduplicate_with_counts(
        parsed.filter(col("ml_use") == TRAINING), texts, classes
    )
    ids = vectorise(
        col("body"),
        tokens_in_id_order(learn_vocabulary(training_df, size)),
        sequence_length,
    ).alias("token_ids")
    return (
        validate_parsed_text_lines(parsed, texts, classes)
        .filter(is_ok())
        .select("line_id", "ml_use", "label_index", ids)
    )


def class_token_counts(training_df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Compute term frequency (`occurrences`) and document frequency (`examples`) per label and token."""
    encoded = training_df.select(
        "label", "copies", token_ids(tokenise(col("body")), vocabulary).alias("ids")
    )
    # Append each text's distinct ids to its full id list so that a single explode feeds both counts.
    exploded_ids = posexplode(concat("ids", array_distinct("ids"))).alias(
        "position", "token_id"
    )
    tokens = encoded.withColumn("length", F.size("ids")).select(
        "label", "copies", "length", exploded_ids
    )
    is_occurrence = col("position") < col("length")
    counts = tokens.groupBy("label", "token_id").agg(
        F.sum(when(is_occurrence, col("copies"))).alias("occurrences"),
        F.sum(when(~is_occurrence, col("copies"))).alias("examples"),
    )
    indexed_tokens = enumerate([UNKNOWN_TOKEN, *vocabulary], start=UNKNOWN_ID)
    token_lookup = create_local_df(
        training_df.sparkSession, indexed_tokens, "token_id int, token string"
    )
    return counts.join(broadcast(token_lookup), "token_id").select(
        "label", "token", "occurrences", "examples"
    )


def _misra_gries_summary(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Compute the Misra-Gries summary of one partition's tokens, merging batch by batch."""
    summary = pa.schema({"token": pa.string(), "count": pa.int64()}).empty_table()
    for batch in batches:
        batch_counts = pc.value_counts(batch["tokens"].flatten())
        combined = pa.concat_tables(
            [summary, pa.table(batch_counts.flatten(), schema=summary.schema)]
        )
        merged = combined.group_by("token", use_threads=False).aggregate(
            [("count", "sum")]
        )
        if merged.num_rows > counters:
            ranked = merged.sort_by(
                [("count_sum", "descending"), ("token", "ascending")]
            )
            top_k = ranked.slice(0, counters)
            cutoff_count = ranked["count_sum"][counters]
            merged = pa.table(
                {
                    "token": top_k["token"],
                    "count_sum": pc.subtract(top_k["count_sum"], cutoff_count),
                }
            )
        summary = pa.table(
            [merged["token"], merged["count_sum"]], schema=summary.schema
        )
    yield from summary.to_batches()


def approximate_vocabulary(
    texts: DataFrame, size: int = VOCABULARY_SIZE, counters: int = 100_000
) -> DataFrame:
    """Estimate the most frequent tokens of a corpus whose cardinality is too high for exact counts.

    Each task shuffles at most `counters` tokens. `estimated_count` is a lower bound that
    undercounts by at most the total token count divided by `counters`.
    """
    summaries = (
        tokenise_texts(texts)
        .select("tokens")
        .mapInArrow(
            lambda batches: _misra_gries_summary(batches, counters),
            "token string, count bigint",
        )
    )
    counts = summaries.groupBy("token").agg(F.sum("count").alias("estimated_count"))
    return _top_tokens(counts, "estimated_count", size)
