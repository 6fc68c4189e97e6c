"""Test that random splits, shuffles and flips are unbiased, deterministic and independent of row order."""

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from modelmill.errors import SettingsError
from modelmill.operators import splits
from modelmill.queries import manifests, masks, patches, tables
from modelmill.queries.images_sql import VALID_IMAGES
from modelmill.queries.manifests_sql import ITEMS
from modelmill.sources.tables import read_table
from tests.support import (
    assert_proportions,
    index_by_key,
    collect_rows,
    run_sql,
    read_table_rows,
)


def test_assigns_each_id_to_one_split_by_fraction(spark, data_dir):
    rows_by_id = index_by_key(tables.split_by_fraction(spark, data_dir), "specimen_id")
    expected_counts = Counter(
        row["specimen_id"] for row in read_table_rows(data_dir, "specimens")
    )
    assert {key: row["row_count"] for key, row in rows_by_id.items()} == expected_counts
    sorted_rows = [rows_by_id[key] for key in sorted(rows_by_id)]
    for subset in (
        sorted_rows,
        sorted_rows[: len(rows_by_id) // 2],
        sorted_rows[len(rows_by_id) // 2 :],
    ):
        assert_proportions(
            [row["default_split"] for row in subset],
            training=0.8,
            validation=0.1,
            test=0.1,
        )
        assert_proportions(
            [row["custom_split"] for row in subset],
            training=0.6,
            validation=0.2,
            test=0.2,
        )


def test_split_assignment_depends_only_on_key_and_seed(spark):
    def assign_splits(df, seed):
        return set(
            df.withColumn("split", splits.random_split("id", seed=seed)).collect()
        )

    assert assign_splits(spark.range(300), 1) < assign_splits(
        spark.range(900).repartition(5), 1
    )
    assert assign_splits(spark.range(300), 1) != assign_splits(spark.range(300), 2)


@pytest.mark.parametrize(
    "shares", [(0.8, 0.1, 0.2), (1.2, -0.1, -0.1), (math.nan, 0.5, 0.5)]
)
def test_rejects_invalid_split_fractions(shares):
    with pytest.raises(SettingsError):
        splits.Fractions(*shares)


def test_assigns_exactly_80_percent_of_files_to_training(spark, data_dir):
    files = index_by_key(patches.split_patch_files(spark, data_dir), "source_file")
    expected_counts = Counter(
        row["source_file"] for row in read_table_rows(data_dir, "patch_records")
    )
    assert {name: row["patches"] for name, row in files.items()} == expected_counts
    train_count = len(files) * 4 // 5
    assert Counter(row["ml_use"] for row in files.values()) == {
        "train": train_count,
        "test": len(files) - train_count,
    }


def test_patches_inherit_file_split_regardless_of_row_order(spark, awkward_dir):
    patches_df = read_table(spark, awkward_dir, "patch_records").select(
        "patch_id", "source_file"
    )
    files_df = splits.split_files(patches_df)
    assert sorted(files_df.collect()) == sorted(
        splits.split_files(patches_df.orderBy(desc("patch_id"))).collect()
    )
    counts_df = (
        splits.with_file_split(patches_df, files_df, "patch_id")
        .groupBy("source_file", "ml_use")
        .count()
    )
    assert sorted(
        counts_df.select("source_file", "count", "ml_use").collect()
    ) == sorted(files_df.collect())
    assert splits.split_files(patches_df.limit(1)).first().ml_use == "test"


def test_each_epoch_is_distinct_permutation_of_training_items(spark, data_dir):
    slots = index_by_key(
        manifests.shuffle_epoch_batches(spark, data_dir), "dataset", "epoch", "slot"
    )
    ids_by_dataset = defaultdict(list)
    for item in run_sql(
        data_dir,
        f"WITH {ITEMS} SELECT * FROM items WHERE ml_use = 'training' ORDER BY line_id",
    ):
        ids_by_dataset[item["dataset"]].append(item["line_id"])
    assert len(slots) == 10 * sum(map(len, ids_by_dataset.values()))
    assert all(row["batch_no"] == row["slot"] // 16 for row in slots.values())
    for dataset, ids in ids_by_dataset.items():
        orders = [
            tuple(slots[dataset, epoch, slot]["line_id"] for slot in range(len(ids)))
            for epoch in range(1, 11)
        ]
        assert all(sorted(order) == ids for order in orders)
        assert len({tuple(ids), *orders}) == 11


def test_epoch_shuffle_is_independent_of_row_order_and_skew_handling(spark, request):
    items_df = spark.range(100).selectExpr("id AS line_id", "'only' AS dataset")
    expected = set(splits.assign_epoch_batches(items_df, epochs=2).collect())
    request.getfixturevalue("every_group_is_hot")
    assert (
        set(splits.assign_epoch_batches(items_df.repartition(3), epochs=2).collect())
        == expected
    )


def _flip_horizontally(pixels, width):
    rows = itertools.batched(itertools.batched(pixels, 3), width)
    return [value for row in rows for pixel in reversed(row) for value in pixel]


def test_image_and_mask_are_flipped_together(spark, data_dir):
    pairs = index_by_key(masks.paired_flip(spark, data_dir), "line_id")
    valid_pairs_sql = f"""WITH {ITEMS}, {VALID_IMAGES}
        SELECT line_id, uri, mask_uri FROM items WHERE dataset = 'image_mask' AND ml_use = 'training'
        AND uri IN (SELECT uri FROM images) AND mask_uri IN (SELECT uri FROM images)"""
    expected = {
        line["line_id"]: (line["uri"], line["mask_uri"])
        for line in run_sql(data_dir, valid_pairs_sql)
    }
    assert {
        key: (pair["image_uri"], pair["mask_uri"]) for key, pair in pairs.items()
    } == expected

    images = index_by_key(read_table_rows(data_dir, "image_objects"), "uri")
    for pair, prefix in itertools.product(pairs.values(), ("image", "mask")):
        source = images[pair[f"{prefix}_uri"]]
        expected_pixels = (
            _flip_horizontally(source["pixels"], source["width"])
            if pair["flipped"]
            else source["pixels"]
        )
        assert pair[f"{prefix}_pixels"] == expected_pixels
    assert_proportions(
        ["flipped" if pair["flipped"] else "kept" for pair in pairs.values()],
        flipped=0.5,
        kept=0.5,
    )
    assert (
        index_by_key(collect_rows(masks.paired_flip(spark, data_dir)), "line_id")
        == pairs
    )
