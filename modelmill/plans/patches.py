"""Jobs that validate and split labelled patches, and convert them to a segmentation dataset of PNG files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    element_at,
    explode_outer,
    format_string,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from modelmill import storage
from modelmill.errors import raise_on_invalid_rows, require_positive
from modelmill.functions.legend import legend_entries, mask_to_rgb_bytes
from modelmill.functions.png import encode_png, encode_stretched_png
from modelmill.operators import masks, splits
from modelmill.operators import patches as patch_steps
from modelmill.operators.examples import is_ok, parse_and_materialise
from modelmill.operators.images import decode_uploads
from modelmill.operators.splits import TRAIN_FILES, TRAINING
from modelmill.plans.imports import import_masks
from modelmill.plans.workspace import Run, Workspace
from modelmill.sources.datasets import Dataset
from modelmill.sources.manifests import IMAGE_MASK, format_mask_line, read_manifests
from modelmill.sources.objects import read_binary_objects, write_objects

# Images are hashed into this many folders to avoid large directory listings and hot key prefixes.
IMAGE_FOLDERS = 16


@dataclass(frozen=True)
class ConversionResult:
    """The registered dataset, and every annotation with its checksum and, if written, its URIs."""

    rows: DataFrame
    run: Run
    dataset: Dataset


def validate_files(run: Run, patches: DataFrame, strict: bool = False) -> DataFrame:
    """Quarantine invalid patches and return a per-file summary. Strict mode raises on an invalid shape."""
    validated = patch_steps.validate_patches(patches, strict)
    run.write("quarantine", patch_steps.get_invalid_patches(validated))
    return patch_steps.summarise_files(validated)


def split_by_file(
    run: Run,
    patches: DataFrame,
    train_fraction: float = splits.DEFAULT_TRAIN_SHARE,
    seed: int = splits.DEFAULT_SEED,
) -> DataFrame:
    """Write the patches partitioned by a file-level train/test split, and return each file's split."""
    file_splits = run.write("files", splits.split_files(patches, train_fraction, seed))
    splits.with_file_split(patches, file_splits, "patch_id").write.partitionBy(
        "ml_use"
    ).parquet(run.path("patches"))
    return file_splits


def _with_uris(annotations: DataFrame, run: Run, num_folders: int) -> DataFrame:
    """Add `image_uri` and `mask_uri`, which are set only for non-duplicate training annotations."""
    root = lit(storage.qualify_path(run.workspace.spark, run.path("images")))
    folder = pmod(xxhash64("patch_id"), lit(num_folders))
    should_write = (col("ml_use") == TRAIN_FILES) & ~col("is_duplicate")
    stem = when(
        should_write,
        format_string("%s/%s/patch_%s_%s", root, folder, "patch_id", "annotator"),
    )
    suffixes = {"image_uri": ".png", "mask_uri": "_mask.png"}
    return annotations.withColumns(
        {name: concat(stem, lit(suffix)) for name, suffix in suffixes.items()}
    )


def _encode_png_files(patches: DataFrame, annotations: DataFrame) -> DataFrame:
    """Encode each annotation's image and RGB mask as PNGs, returning rows of `uri` and `file_bytes`."""
    output_uris = annotations.select("patch_id", "annotator", "image_uri", "mask_uri")
    mask = element_at(array(*patch_steps.LABEL_PLANES), col("annotator"))
    png_columns = {
        "image_uri": encode_stretched_png(*patch_steps.BANDS, "side"),
        "mask_uri": encode_png(mask_to_rgb_bytes(mask), "side"),
    }
    file_structs = [
        struct(col(uri_column).alias("uri"), content.alias("file_bytes"))
        for uri_column, content in png_columns.items()
    ]
    # Force a sort-merge join: the planes compress so well that Spark would otherwise broadcast the patches.
    return (
        patches.hint("merge")
        .join(output_uris, "patch_id")
        .select(inline(array(*file_structs)))
    )


def _read_manifest_lines(run: Run) -> DataFrame:
    return read_manifests(
        run.workspace.spark, {TRAINING: run.path("manifest")}, IMAGE_MASK
    )


def convert_patches(
    workspace: Workspace,
    patches: DataFrame,
    name: str = "land-cover",
    train_fraction: float = splits.DEFAULT_TRAIN_SHARE,
    seed: int = splits.DEFAULT_SEED,
    strict: bool = False,
    image_folders: int = IMAGE_FOLDERS,
) -> ConversionResult:
    """Write the training annotations, excluding duplicate masks, and register them as a dataset.

    Invalid patches and duplicate masks are reported in the run. Strict mode raises on an invalid
    shape or a duplicate before any image is written.
    """
    require_positive(image_folders=image_folders)
    run = workspace.new_run(name)
    validated = patch_steps.validate_patches(patches, strict, checksums=True)
    mask_index = patch_steps.build_mask_index(validated)
    duplicates = patch_steps.find_duplicate_masks(mask_index, strict)

    file_splits = splits.split_files(validated, train_fraction, seed)
    masks_with_uris = _with_uris(
        splits.with_file_split(mask_index, file_splits, "patch_id"), run, image_folders
    )
    reports = {
        "labellings": masks_with_uris,
        "quarantine": patch_steps.get_invalid_patches(validated),
        "duplicates": duplicates,
    }
    annotations = run.write_all(reports)["labellings"]

    to_write = annotations.dropna(subset="image_uri")
    write_objects(_encode_png_files(patches, to_write))
    colours = legend_entries(col("class_numbers"))
    manifest = to_write.select(
        format_mask_line(col("image_uri"), col("mask_uri"), colours, col("ml_use"))
    )
    manifest.write.text(run.path("manifest"))
    import_result = import_masks(workspace, name, _read_manifest_lines(run))
    return ConversionResult(
        annotations.withColumn("class_names", colours["name"]),
        run,
        import_result.dataset,
    )


def read_class_balance(run: Run) -> DataFrame:
    """Count the manifest lines and `pixels` per class from the files of a converted dataset.

    The manifest and masks are read as they are for training, so this also validates them:
    a missing or corrupt mask raises an error. Classes encoded as black are indistinguishable;
    their pixels are attributed to the last such class listed on the line.
    """
    spark = run.workspace.spark
    parsed = parse_and_materialise(_read_manifest_lines(run), IMAGE_MASK)
    vocabulary = storage.checkpoint(masks.build_class_vocabulary(parsed))
    mask_files = read_binary_objects(spark, run.path(), names="*_mask.png")
    class_masks = masks.build_class_masks(
        parsed, decode_uploads(mask_files), vocabulary
    )
    grouped_pixels = class_masks.withColumn(
        "class_index", explode_outer("class_mask")
    ).groupBy("status", "class_index")
    counts = storage.checkpoint(
        grouped_pixels.agg(
            count("*").alias("pixels"), F.min("line_id").alias("line_id")
        )
    )
    raise_on_invalid_rows(
        counts.filter(~is_ok()).select("line_id", "status"),
        "a written manifest line cannot be used",
    )
    return vocabulary.join(
        counts.select("class_index", "pixels"), "class_index", "left"
    ).fillna({"pixels": 0})
