"""Format chosen/rejected conversation pairs for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form its
completion, with a character-level loss mask. Everything uses native Spark expressions, and the texts
are shuffled once unless a single conversation is too large for one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    least,
    length,
    lit,
    nullif,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from modelmill import storage
from modelmill.errors import require_positive
from modelmill.llm.documents import text_or_empty
from modelmill.operators.ordering import with_row_index
from modelmill.operators.skew import find_hot_keys, salted_join

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"
TURNS_PER_ROW = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `before_role` + role + `before_text` + text + `after_text`. Defaults to ChatML.

    The loss mask covers the text and `after_text` of `trained_role` turns, so the model also learns to stop.
    """

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.before_text))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after_text))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(
            transform(turns, lambda turn: concat(self._head(turn), self._body(turn))),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as zero-based, end-exclusive code point spans of the rendered text.

        Offsets are computed from lengths, so template markers inside a turn's text cannot shift them.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + length(self._head(turn))
            end = start + length(self._body(turn))
            extended_spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return struct(end.alias("end"), spans.alias("spans"))

        initial_state = struct(lit(0), array()).cast(
            "struct<end: int, spans: array<struct<start: int, end: int>>>"
        )
        return aggregate(turns, initial_state, accumulate_spans)["spans"]


def _select_turns(conversations: DataFrame, side: str, id_column: str) -> DataFrame:
    return conversations.filter(col(id_column).isNotNull()).select(
        col(id_column).alias("pair_id"),
        lit(side).alias("side"),
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty("text").alias("text"),
    )


def _assign_turn_positions(turns: DataFrame, has_hot_keys: bool) -> DataFrame:
    """Deduplicate turns and add their `position` within each side. Skewed pairs are indexed across multiple tasks."""
    sort_key = struct(
        col("turn").isNull().alias("is_last"),
        "turn",
        "role",
        xxhash64("text").alias("text"),
    )
    if has_hot_keys:
        return with_row_index(
            storage.checkpoint(turns.distinct()),
            ["pair_id", "side"],
            sort_key,
            "position",
        )
    position = (
        row_number()
        .over(Window.partitionBy("pair_id", "side").orderBy(sort_key))
        .cast("bigint")
        - 1
    )
    return turns.repartition("pair_id").distinct().withColumn("position", position)


def _build_aligned_chunks(indexed_turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Collect each side's turns into arrays, in chunks that start at the same `offset` on both sides."""
    turn = struct("position", "role", "text")
    side_arrays = [
        sort_array(collect_list(when(col("side") == side, turn))).alias(side)
        for side in SIDES
    ]
    offset = col("position") - col("position") % turns_per_row
    return indexed_turns.groupBy("pair_id", offset.alias("offset")).agg(*side_arrays)


def _find_divergence_points(chunks: DataFrame, trained_role: str) -> DataFrame:
    """Return each pair's status and the number of turns in its common prefix."""
    turn_matches = zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    first_mismatch = (
        col("offset") + nullif(array_position(turn_matches, False), lit(0)) - 1
    )
    trained_positions = [
        F.filter(side, lambda turn: turn["role"] == trained_role)["position"]
        for side in SIDES
    ]
    pairs = chunks.groupBy("pair_id").agg(
        F.min(first_mismatch).alias("fork"),
        least(*[F.sum(size(side)) for side in SIDES]).alias("fewer_turns"),
        least(
            *[
                coalesce(F.max(array_max(positions)), lit(-1))
                for positions in trained_positions
            ]
        ).alias("last_answer"),
    )
    status = (
        when(col("fewer_turns") == 0, "unpaired")
        .when(col("fork").isNull(), "identical")
        .when(col("last_answer") < col("fork"), "no_answer")
        .otherwise("ok")
    )
    return pairs.select(
        "pair_id",
        status.alias("status"),
        coalesce("fork", "fewer_turns").alias("prompt_turns"),
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_column: str = "conv_id",
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Build preference pairs from two tables of turns (id, `turn`, `role`, `text`), matched by conversation id.

    Returns one row per pair: `pair_id`, `part`, `status`, `prompt_turns`, `prompt`, `chosen`,
    `chosen_mask`, `rejected` and `rejected_mask`. The prompt plus a completion is that side's full
    conversation. Pairs with more than `turns_per_row` turns are split across rows, whose texts should
    be concatenated in `part` order; each row's masks are relative to its own texts.

    Only pairs with status `ok` are usable for training. The other statuses are `unpaired` (one side is
    missing), `identical` and `no_answer` (a completion has no turn with the trained role).

    Turns are compared by role and text. Turn numbers are used only for ordering, with nulls last and
    ties broken by role and text hash. Duplicate rows count once. Null text is treated as empty and a
    null role as `unknown`. Rows with a null id belong to no pair and are dropped.
    """
    require_positive(turns_per_row=turns_per_row)
    turns = _select_turns(chosen, "chosen", id_column).unionByName(
        _select_turns(rejected, "rejected", id_column)
    )
    hot_keys = find_hot_keys(turns, "pair_id")
    chunks = _build_aligned_chunks(
        _assign_turn_positions(turns, bool(hot_keys)), turns_per_row
    )
    chunks_with_status = salted_join(
        chunks,
        _find_divergence_points(chunks, template.trained_role),
        "pair_id",
        ["offset"],
        "inner",
        hot=hot_keys,
    )
    prompt = template.render(
        F.filter("chosen", lambda turn: turn["position"] < col("prompt_turns"))
    )
    completions = []
    for side in SIDES:
        completion_turns = F.filter(
            side, lambda turn: turn["position"] >= col("prompt_turns")
        )
        completions += [
            template.render(completion_turns).alias(side),
            template.mask(completion_turns).alias(f"{side}_mask"),
        ]
    part = floor(col("offset") / turns_per_row).alias("part")
    return chunks_with_status.select(
        "pair_id", part, "status", "prompt_turns", prompt.alias("prompt"), *completions
    )
