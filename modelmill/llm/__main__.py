"""Run one corpus operator on Parquet files, write its result to a new folder, and print the output path."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from modelmill.cli import build_parser, run_command
from modelmill.cli.options import Commands, option, combine_options
from modelmill.llm import (
    decontamination,
    exact_duplicates,
    near_duplicates,
    pieces,
    sharding,
    substrings,
    url_filters,
)
from modelmill.llm.language_id import fit_language_identifier
from modelmill.llm.language_model import score_texts
from modelmill.llm.preferences import format_preferences

command = Commands()

DESTINATION_OPTION = option(
    "--destination", "a new folder for the result", required=True
)
DOCUMENTS_OPTION = option(
    "--documents", "Parquet files with doc_id and text", nargs="+", required=True
)
IO_OPTIONS = combine_options(DOCUMENTS_OPTION, DESTINATION_OPTION)


def _read_documents(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.parquet(*options.documents)


def _written(df: DataFrame, options: Namespace) -> dict:
    df.write.parquet(options.destination)
    return {"result": options.destination}


@command(
    option(
        "--pages", "Parquet files with page_id, url and html", nargs="+", required=True
    ),
    option(
        "--rules",
        "CSV files of verdict, host and path, without a header",
        nargs="+",
        required=True,
    ),
    option("--redirects", "Parquet files with source_url and target_url", nargs="+"),
    DESTINATION_OPTION,
)
def filter_urls(spark: SparkSession, options: Namespace) -> dict:
    """Allow or block pages based on their URL and its redirect aliases."""
    rules_df = spark.read.csv(options.rules, url_filters.RULES_SCHEMA)
    redirects_df = spark.read.parquet(*options.redirects) if options.redirects else None
    return _written(
        url_filters.apply_url_rules(
            spark.read.parquet(*options.pages), rules_df, redirects_df
        ),
        options,
    )


@command(
    IO_OPTIONS,
    option(
        "--labelled",
        "Parquet files with text and lang to learn from",
        nargs="+",
        required=True,
    ),
)
def identify_languages(spark: SparkSession, options: Namespace) -> dict:
    """Detect each document's language, with a score and an ambiguity flag."""
    prediction = (
        fit_language_identifier(spark.read.parquet(*options.labelled))
        .identify(col("text"))
        .alias("found")
    )
    return _written(
        _read_documents(spark, options)
        .select("doc_id", prediction)
        .select("doc_id", "found.*"),
        options,
    )


@command(
    IO_OPTIONS,
    option(
        "--index",
        "the folder of the digest index; it is made on first use",
        required=True,
    ),
    option("--buckets", "the number of buckets of a new index", type=int),
)
def drop_copies(spark: SparkSession, options: Namespace) -> dict:
    """Deduplicate a batch of documents against the digest index, and index the new ones."""
    index = exact_duplicates.DigestIndex(spark, options.index, options.buckets)
    return _written(
        exact_duplicates.drop_exact_duplicates(_read_documents(spark, options), index),
        options,
    )


@command(
    IO_OPTIONS,
    option(
        "--threshold",
        "the similarity that links two documents",
        type=float,
        default=0.75,
    ),
)
def drop_near_copies(spark: SparkSession, options: Namespace) -> dict:
    """Keep one document from each cluster of near-duplicates."""
    settings = near_duplicates.SimilaritySettings(options.threshold)
    deduplicated_df = near_duplicates.drop_near_duplicates(
        _read_documents(spark, options), settings
    )
    return _written(deduplicated_df, options) | {
        "miss_probability": settings.miss_probability
    }


@command(
    IO_OPTIONS,
    option("--min-words", "the shortest run of words to remove", type=int, default=13),
)
def remove_passages(spark: SparkSession, options: Namespace) -> dict:
    """Remove passages that already appear in an earlier document."""
    return _written(
        substrings.remove_repeated_passages(
            _read_documents(spark, options), options.min_words
        ),
        options,
    )


@command(
    IO_OPTIONS,
    option(
        "--benchmark", "Parquet files with item_id and text", nargs="+", required=True
    ),
)
def decontaminate(spark: SparkSession, options: Namespace) -> dict:
    """Drop documents that contain a benchmark passage."""
    benchmark_df = spark.read.parquet(*options.benchmark)
    return _written(
        decontamination.drop_contaminated(
            _read_documents(spark, options), benchmark_df
        ),
        options,
    )


@command(
    IO_OPTIONS,
    option(
        "--learn-from",
        "an SQL condition that picks the training documents",
        required=True,
    ),
    option("--order", "the length of the longest n-grams", type=int, default=3),
)
def score(spark: SparkSession, options: Namespace) -> dict:
    """Score each document with an n-gram model trained on a subset of the corpus."""
    return _written(
        score_texts(
            _read_documents(spark, options), expr(options.learn_from), options.order
        ),
        options,
    )


@command(
    IO_OPTIONS,
    option("--model", "a SentencePiece model file", required=True),
    option(
        "--samples",
        "the number of distinct segmentations of each text",
        type=int,
        default=3,
    ),
    option(
        "--alpha",
        "how strongly likely segmentations are preferred",
        type=float,
        default=1.0,
    ),
    option(
        "--seed",
        "another one gives other samples, for example in each epoch",
        type=int,
        default=0,
    ),
)
def encode(spark: SparkSession, options: Namespace) -> dict:
    """Tokenise each document into several randomly sampled segmentations."""
    docs_df = _read_documents(spark, options)
    vocabulary = pieces.read_vocabulary(spark, options.model)
    samples_df = pieces.sample_segmentations(
        docs_df, vocabulary, options.samples, alpha=options.alpha, seed=options.seed
    )
    return _written(samples_df, options)


@command(
    option(
        "--store",
        "the folder of the sharded store; it is made on first use",
        required=True,
    ),
    option("--documents", "Parquet files of documents to add first", nargs="+"),
    option(
        "--shards",
        "the number of shards, if the store is new or that number is to change",
        type=int,
    ),
    option(
        "--slots",
        "the number of virtual slots of a new store",
        type=int,
        default=sharding.DEFAULT_NUM_SLOTS,
    ),
)
def shard(spark: SparkSession, options: Namespace) -> dict:
    """Append documents to a sharded store, and publish a rebalanced slot map."""
    store = sharding.ShardedStore(spark, options.store)
    record_spec = sharding.RecordSpec.of_documents()
    if options.documents:
        if store.versions.latest() is None:
            store.publish(
                sharding.plan_shards(
                    _read_documents(spark, options),
                    record_spec,
                    options.shards,
                    options.slots,
                )
            )
        store.append(_read_documents(spark, options), record_spec)
    version = store.rebalance(record_spec, options.shards)
    return {"version": version, "shard_bytes": store.slot_map(version).shard_bytes()}


@command(
    option(
        "--chosen",
        "Parquet files with conv_id, turn, role and text",
        nargs="+",
        required=True,
    ),
    option(
        "--rejected",
        "the same for the rejected conversations",
        nargs="+",
        required=True,
    ),
    DESTINATION_OPTION,
)
def format_pairs(spark: SparkSession, options: Namespace) -> dict:
    """Convert chosen and rejected conversations into a prompt and two masked completions."""
    conversation_dfs = (
        spark.read.parquet(*paths) for paths in (options.chosen, options.rejected)
    )
    return _written(format_preferences(*conversation_dfs), options)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, creating a session if needed."""
    run_command(build_parser("modelmill.llm", __doc__, [command]), arguments)


if __name__ == "__main__":
    main()
