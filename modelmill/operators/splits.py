"""Deterministic splits, shuffles and samples. Randomness is hash-based and independent of row order."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from modelmill import storage
from modelmill.errors import SettingsError, require_positive
from modelmill.functions.numbers import seeded_hash, seeded_uniform, integer_divide
from modelmill.operators.ordering import with_row_index
from modelmill.operators.skew import salted_join

TRAINING, VALIDATION, TEST = SPLITS = ("training", "validation", "test")
UNASSIGNED = "unassigned"
# Split names for a file-level train/test split.
TRAIN_FILES, TEST_FILES = "train", "test"
DEFAULT_TRAIN_SHARE = 0.8
DEFAULT_SEED = 42
DEFAULT_BATCH_SIZE = 16


@dataclass(frozen=True)
class Fractions:
    """Fractions of the data assigned to the training, validation and test splits."""

    training: float = 0.8
    validation: float = 0.1
    test: float = 0.1

    def __post_init__(self) -> None:
        fractions = (self.training, self.validation, self.test)
        if min(fractions) < 0 or not math.isclose(sum(fractions), 1.0):
            raise SettingsError(
                f"split fractions must not be negative and must sum to 1, got {fractions}"
            )


def random_split(
    key: Column | str, fractions: Fractions = Fractions(), seed: int = DEFAULT_SEED
) -> Column:
    """Assign a split by hashing `key`. Duplicates get the same split, and assignments are stable as rows are added."""
    random_value = seeded_uniform(seed, key)
    return (
        when(random_value < fractions.training, TRAINING)
        .when(random_value < 1 - fractions.test, VALIDATION)
        .otherwise(TEST)
    )


def predefined_split(ml_use: Column) -> Column:
    """Return `ml_use` if it exactly matches a split name, otherwise 'unassigned'."""
    return when(ml_use.isin(*SPLITS), ml_use).otherwise(UNASSIGNED)


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows with the given `split_name`."""
    return df.filter(col("split_name") == split_name)


def split_files(
    df: DataFrame, train_share: float = DEFAULT_TRAIN_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per `source_file` with its `row_count` and its assigned split as `ml_use`.

    Exactly floor(train_share * files) files are randomly assigned to training and the rest to
    testing. Neighbouring tiles share a file, so splitting by file prevents data leakage.
    """
    if not 0 <= train_share <= 1:
        raise SettingsError(f"train_share must lie from 0 to 1, got {train_share}")
    files = storage.checkpoint(
        df.groupBy("source_file").agg(F.count("*").alias("row_count"))
    )
    shuffled_files = with_row_index(
        files,
        [],
        struct(seeded_hash(seed, "source_file"), "source_file"),
        "draw",
        size="files",
    )
    num_train_files = floor(
        col("files") * lit(str(train_share)).cast("decimal(16, 15)")
    )
    ml_use = when(col("draw") < num_train_files, TRAIN_FILES).otherwise(TEST_FILES)
    return shuffled_files.select("source_file", "row_count", ml_use.alias("ml_use"))


def with_file_split(df: DataFrame, file_splits: DataFrame, id_col: str) -> DataFrame:
    """Add the `ml_use` that `split_files` assigned to each row's source file."""
    return salted_join(
        df,
        file_splits.select("source_file", "ml_use"),
        "source_file",
        [id_col],
        "inner",
    )


def split_sizes(items: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Count items and files per dataset and split, along with the full and total batches per epoch."""
    require_positive(batch_size=batch_size)
    count = F.count("*")
    return items.groupBy("dataset", "ml_use").agg(
        count.alias("item_count"),
        count_distinct("source_file").alias("file_count"),
        integer_divide(count, batch_size).alias("steps_per_epoch"),
        integer_divide(count + (batch_size - 1), batch_size).alias("batches"),
    )


def assign_epoch_batches(
    items: DataFrame,
    epochs: int,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each `line_id` a position (`slot`) and batch in each epoch, reshuffling per dataset and epoch."""
    require_positive(epochs=epochs, batch_size=batch_size)
    ids = storage.checkpoint(items.select("line_id", "dataset"))
    epoch_items = ids.select(
        "line_id", explode(sequence(lit(1), lit(epochs))).alias("epoch"), "dataset"
    )
    sort_key = struct(seeded_hash(seed, "epoch", "line_id"), "line_id")
    indexed = with_row_index(epoch_items, ["dataset", "epoch"], sort_key, "slot")
    return indexed.withColumn("batch_no", integer_divide(col("slot"), batch_size))


def first_line_per_file(lines: DataFrame) -> DataFrame:
    """Return the first line of each manifest file, regardless of content, as the sample for a test run."""
    first_line = min_by(struct(*lines.columns), struct("line_no", "line_id"))
    return lines.groupBy("source_file").agg(first_line.alias("line")).select("line.*")
