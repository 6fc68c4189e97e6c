"""Sample multiple distinct SentencePiece segmentations per text, and decode piece ids back to text.

Training on varied segmentations (subword regularisation) makes a model less dependent on any one of them.
Neither encoding nor decoding shuffles: each task builds one lattice over the distinct words in a batch
and searches it for each text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from modelmill import storage
from modelmill.errors import SettingsError, require_positive
from modelmill.llm import ragged
from modelmill.llm.documents import text_or_empty
from modelmill.llm.gumbel_search import PathSample, sample_top_k_paths
from modelmill.llm.lattice import Lattice, PieceMatcher, Vocabulary, parse_vocabulary
from modelmill.llm.words import combine

# Larger batches reuse more of the lattice across words, but need about 60x their size in memory.
LATTICE_BYTES = 1 << 20
SAMPLES_SCHEMA = (
    "doc_id long, sample long, piece_ids array<int>, log_prob double, perturbed double, log_inclusion double, "
    "round_trip boolean"
)


def read_vocabulary(spark: SparkSession, model_path: str) -> Vocabulary:
    """Read the vocabulary from a SentencePiece model file on any file system accessible to Spark."""
    return parse_vocabulary(storage.read_bytes(spark, model_path))


def _sample_batch_paths(
    batch: pa.RecordBatch, matcher: PieceMatcher, num_samples: int, alpha: float
) -> tuple[Lattice, list[list[PathSample]]]:
    texts = batch["text"].cast(pa.string())
    seeds = batch["seed"].to_numpy().view(np.uint64)
    if matcher.vocabulary.leading_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
    content, text_bounds = ragged.from_bytes(texts)
    chunk_bounds = matcher.cuts(content, text_bounds)
    chunks = ragged.to_binary_array(content, chunk_bounds).dictionary_encode()
    lattice = Lattice.of(chunks.dictionary, matcher, alpha)
    row_indices = ragged.get_parent_indices(np.searchsorted(chunk_bounds, text_bounds))
    chunk_seeds = combine(
        seeds[row_indices],
        (chunk_bounds[:-1] - text_bounds[row_indices]).view(np.uint64),
    )
    walks = []
    for sample_index in range(num_samples):
        edges, starts = lattice.walk(
            chunks.indices.to_numpy(), chunk_bounds, combine(chunk_seeds, sample_index)
        )
        walks.append(np.split(edges, np.searchsorted(starts, text_bounds[1:-1])))
    return lattice, [
        sample_top_k_paths(lattice, row_walks, seed)
        for seed, *row_walks in zip(seeds.tolist(), *walks)
    ]


def _encode_batch(
    batch: pa.RecordBatch, matcher: PieceMatcher, num_samples: int, alpha: float
) -> pa.RecordBatch:
    lattice, samples_by_row = _sample_batch_paths(batch, matcher, num_samples, alpha)
    sample_bounds = ragged.lengths_to_bounds(
        [len(row_samples) for row_samples in samples_by_row]
    )
    row_indices = ragged.get_parent_indices(sample_bounds)
    paths, log_probs, perturbed, log_inclusions = zip(
        *(sample for row_samples in samples_by_row for sample in row_samples)
    )
    ids = lattice.pieces[np.concatenate(paths)]
    bounds = ragged.lengths_to_bounds([len(path) for path in paths])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "sample": np.arange(len(row_indices)) - sample_bounds[row_indices],
            "piece_ids": ragged.to_list_array(ids, bounds),
            "log_prob": np.array(log_probs),
            "perturbed": np.array(perturbed),
            "log_inclusion": np.array(log_inclusions),
            "round_trip": pc.equal(
                matcher.vocabulary.decode(ids, bounds),
                batch["text"].take(row_indices).cast(pa.binary()),
            ),
        }
    )


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 3,
    *,
    alpha: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw `samples` distinct segmentations of each full text, without replacement.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    `alpha`; 0 gives a uniform distribution. Sampling depends only on the seed, row id and text, so it is
    deterministic across retries and partitionings, and increasing `samples` preserves the earlier samples.

    Returns one row per sample: `doc_id`, `sample` (zero-based), `piece_ids`, `log_prob`, `perturbed` (the
    Gumbel score, decreasing with `sample`), `log_inclusion` and `round_trip` (whether the ids decode to the
    text). Weighting samples by exp(log_prob - log_inclusion) gives unbiased means over all segmentations.

    A text with fewer segmentations than requested yields all of them, each with inclusion probability 1.
    A null or empty text yields one sample with no pieces. Duplicate rows yield duplicate samples; a null
    id is treated as a regular key.
    """
    require_positive(samples=samples)
    if not alpha >= 0:
        raise SettingsError("alpha must not be negative")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = PieceMatcher(vocabulary)
        for batch in ragged.rebatch_by_text_size(batches, LATTICE_BYTES):
            yield _encode_batch(batch, matcher, samples, alpha)

    doc_id = col(id_column).cast("bigint")
    row_seed = xxhash64(lit(seed).cast("bigint"), doc_id)
    texts = docs.select(
        doc_id.alias("doc_id"),
        row_seed.alias("seed"),
        text_or_empty(text_column).alias("text"),
    )
    return texts.mapInArrow(encode_batches, SAMPLES_SCHEMA)


def decode_piece_ids(piece_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array column of piece ids to text.

    Control pieces decode to an empty string, and invalid UTF-8 to U+FFFD. Returns null if the array is
    null or contains a null or out-of-vocabulary id.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        ids, bounds = ragged.from_list_array(id_lists)
        is_valid_id = (ids >= 0) & (ids < len(vocabulary.log_probs))
        is_invalid_row = (
            np.diff(ragged.lengths_to_bounds(~is_valid_id)[bounds]) > 0
        ) | id_lists.is_null().to_numpy(False)
        texts = vocabulary.decode(
            np.where(is_valid_id, ids, 0).astype(np.int32), bounds
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in texts],
            pa.string(),
            mask=is_invalid_row,
        )

    return arrow_udf(decode, "string")(piece_ids)
