"""Convert multi-party conversations into one training example per participant.

Uses only built-in Spark expressions, so no rows are serialised to Python workers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    isnull,
    length,
    lit,
    nullif,
    nvl,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from tillwatch.llm.ranking import with_global_rank
from tillwatch.operators.skew import find_frequent_values, salted_join

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

_TURN_ORDER = ("is_unnumbered", "turn", "speaker", "text")


@dataclass(frozen=True)
class Template:
    """Chat template that renders a message as `start`, header, newline, content, `end`, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space in each, to prevent message injection."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: Template = Template(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each conversation in `turns` once per participant.

    The input columns are `conv_id`, `turn`, `text` and the column named by `speaker_col`.

    The participant's own turns become assistant messages, other speakers' turns become named user
    messages, and "system" turns remain system messages. The output has `conv_id`, `perspective`,
    `part`, `n_turns`, the rendered `text`, `turn_mask` (true for the participant's own turns) and
    `loss_spans`: zero-based [`start`, `end`) code point ranges covering the content and end marker
    of those turns.

    Each row has at most `turns_per_part` turns. Longer conversations are split into parts that
    concatenate in order to the full text, so there is no limit on conversation length.

    Turns are ordered by `turn` (nulls last), then speaker, then text. Rows are deduplicated. Null
    text is treated as empty, a null or blank speaker becomes "unknown", and rows with a null
    `conv_id` form one conversation. A conversation with only system turns produces no rows. Other
    columns are ignored.
    """
    speaker = nullif(trim(col(speaker_col).cast("string")), lit(""))
    df = turns.select(
        "conv_id",
        isnull("turn").alias("is_unnumbered"),
        "turn",
        nvl(speaker, lit(UNKNOWN_SPEAKER)).alias("speaker"),
        nvl("text", lit("")).alias("text"),
    )
    conv_hash = xxhash64("conv_id")
    hot_keys = find_frequent_values(df, conv_hash)
    parts = _split_with_single_shuffle(
        df.filter(~conv_hash.isin(hot_keys)), turns_per_part
    )
    if hot_keys:
        parts = parts.unionByName(
            _split_with_range_partitioning(
                df.filter(conv_hash.isin(hot_keys)), turns_per_part
            )
        )
    return _render_dialogues(
        parts.withColumn("perspective", explode("participants")), template
    )


def _split_with_single_shuffle(turns: DataFrame, turns_per_part: int) -> DataFrame:
    conv_window = Window.partitionBy("conv_id")
    turn_idx = row_number().over(conv_window.orderBy(*_TURN_ORDER)) - 1
    numbered = turns.repartition("conv_id").distinct().withColumn("number", turn_idx)
    all_participants = array_distinct(
        flatten(collect_set("participants").over(conv_window))
    )
    return _group_into_parts(numbered, turns_per_part).withColumn(
        "participants", all_participants
    )


def _split_with_range_partitioning(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split like `_split_with_single_shuffle`, for conversations too large for a single task."""
    key = struct("conv_id").alias("dialogue")
    ranked = with_global_rank(turns.distinct(), ["conv_id", *_TURN_ORDER]).select(
        "*", key
    )
    summary = ranked.groupBy("dialogue").agg(
        F.min("position").alias("first"), _participants()
    )
    is_hot = lit(True)
    numbered = salted_join(
        ranked, summary.drop("participants"), ["dialogue"], is_hot=is_hot
    )
    numbered = numbered.withColumn("number", col("position") - col("first"))
    parts = (
        _group_into_parts(numbered, turns_per_part)
        .drop("participants")
        .select("*", key)
    )
    return salted_join(parts, summary.drop("first"), ["dialogue"], is_hot=is_hot).drop(
        "dialogue"
    )


def _group_into_parts(numbered: DataFrame, turns_per_part: int) -> DataFrame:
    turns = sort_array(collect_list(struct("number", "speaker", "text"))).alias("turns")
    part = expr(f"number div {turns_per_part}").alias("part")
    return numbered.groupBy("conv_id", part).agg(turns, _participants())


def _participants() -> Column:
    return collect_set(nullif(col("speaker"), lit(SYSTEM))).alias("participants")


def _render_dialogues(perspectives: DataFrame, template: Template) -> DataFrame:
    def render_message(turn: Column) -> Column:
        is_own = turn["speaker"] == col("perspective")
        name = template.defused(regexp_replace(turn["speaker"], r"\s+", "_"))
        header = (
            when(is_own, "assistant")
            .when(turn["speaker"] == SYSTEM, SYSTEM)
            .otherwise(concat(lit("user name="), name))
        )
        return struct(
            is_own.alias("is_own"),
            concat(lit(template.start), header, lit("\n")).alias("head"),
            concat(template.defused(turn["text"]), lit(template.end)).alias("body"),
        )

    def append_span(spans: Column, msg: Column) -> Column:
        msg_offset = nvl(try_element_at(spans, lit(-1))["end"] + 1, lit(0))
        start = msg_offset + length(msg["head"])
        end = start + length(msg["body"])
        return array_append(spans, struct(start.alias("start"), end.alias("end")))

    messages = col("messages")
    spans = aggregate(
        messages, array().cast("array<struct<start int, end int>>"), append_span
    )
    rendered = transform(
        messages, lambda msg: concat(msg["head"], msg["body"], lit("\n"))
    )
    return perspectives.withColumn(
        "messages", transform("turns", render_message)
    ).select(
        "conv_id",
        "perspective",
        "part",
        size(messages).alias("n_turns"),
        array_join(rendered, "").alias("text"),
        messages["is_own"].alias("turn_mask"),
        F.filter(spans, lambda _, i: messages[i]["is_own"]).alias("loss_spans"),
    )
