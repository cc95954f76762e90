"""Rebuild conversations from their event logs and render them for training.

An event has a `conv_id`, a sequence number `seq`, a `message_id`, a `kind`, a `role` and a
`text`. The event kinds are:

- `message` creates a message with its initial text,
- `delta` appends streamed text to it,
- `edit` replaces its text,
- `regenerate` resets it and discards the messages that had followed it.

A turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. To prevent turn marker injection,
roles and texts are escaped by inserting a backslash after each `<` that is followed by `|` or a
backslash. Removing that backslash restores the original.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.llm.tasks import as_text, stored

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
EVENT_KINDS = ("message", "edit", "regenerate", "delta")

_SEQS_PER_BUCKET = 2**14


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape` and restore newlines that were escaped in a role."""
    return F.replace(
        F.replace(text, F.lit("<\\n"), F.lit("\n")), F.lit("<\\"), F.lit("<")
    )


def _text_or_empty(column: str) -> Column:
    return F.coalesce(as_text(column), F.lit(""))


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each row of `conv_id`, `turn`, `role` and `text` to a `message` event.

    Rows with the same turn are all kept, ordered by role and text. Null turns sort last.
    """
    turn_window = Window.partitionBy("conv_id", "turn").orderBy(
        _text_or_empty("role"), _text_or_empty("text")
    )
    return turns.select(
        "conv_id",
        F.col("turn").alias("seq"),
        F.struct("turn", F.row_number().over(turn_window).alias("copy")).alias(
            "message_id"
        ),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )


def _message_key() -> Column:
    return F.struct("conv_id", "message_id")


def _aggregate_preceding_messages(
    messages: DataFrame, value_col: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return each `message`, its `seq`, and partial aggregates of preceding messages in `earlier`.

    Conversations are bucketed by sequence number to spread very large ones across many tasks. One
    aggregate covers the message's own bucket and the other covers all preceding buckets. Message
    text is excluded from the shuffle.
    """
    bucket = F.struct(
        "conv_id", F.floor(F.col("seq") / _SEQS_PER_BUCKET).alias("number")
    )
    bucketed = messages.select(
        _message_key().alias("message"), "seq", value_col, bucket.alias("stretch")
    )

    def preceding_window(partition_col: str, *order_cols: str) -> WindowSpec:
        window = Window.partitionBy(partition_col).orderBy(
            *map(F.asc_nulls_last, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    prior_buckets_agg = agg_func("own").over(
        preceding_window("stretch.conv_id", "stretch.number")
    )
    within_bucket_agg = agg_func(value_col).over(
        preceding_window("stretch", "seq", "message.message_id")
    )
    bucket_aggs = bucketed.groupBy("stretch").agg(agg_func(value_col).alias("own"))
    return bucketed.join(
        bucket_aggs.select("stretch", prior_buckets_agg.alias("far")), "stretch"
    ).select(
        "message",
        "seq",
        F.array_compact(F.array("far", within_bucket_agg)).alias("earlier"),
    )


def resolve_final_messages(
    events: DataFrame, rewind_kinds: Sequence[str] = ("regenerate",)
) -> DataFrame:
    """Replay an event log into final messages: `conv_id`, `seq`, `message_id`, `role`, `text`.

    A message keeps the position of its first event and its first non-null role. An event whose kind
    is in `rewind_kinds` discards the messages created between its target message and that event.

    Events are deduplicated. Ties on `seq` are broken by `EVENT_KINDS` order and then by text, and
    null `seq` values sort last. Null texts and roles become empty strings, null ids are treated as
    regular ids, and events with a null or unknown kind are skipped. Other columns are ignored.
    """
    deduplicated_events = (
        events.select("conv_id", "message_id", "seq", "kind", "role", "text")
        .withColumn("text", _text_or_empty("text"))
        .filter(F.col("kind").isin(*EVENT_KINDS))
        .repartition("conv_id", "message_id")
        .distinct()
    )
    message_window = Window.partitionBy("conv_id", "message_id")
    precedence = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    ordered_window = message_window.orderBy(
        F.asc_nulls_last("seq"), precedence, "text", "role"
    )
    last_reset_step = F.max(
        F.when(F.col("kind") != "delta", F.col("step")).otherwise(0)
    ).over(message_window)
    active_fragment = F.when(
        F.col("step") >= F.col("restart"), F.struct("step", "text")
    )
    messages = stored(
        deduplicated_events.withColumn("step", F.row_number().over(ordered_window))
        .withColumn("restart", last_reset_step)
        .groupBy("conv_id", "message_id")
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("role", F.when(F.col("role").isNotNull(), F.col("step"))).alias(
                "role"
            ),
            F.array_join(
                F.array_sort(F.collect_list(active_fragment))["text"], ""
            ).alias("text"),
            F.max(F.when(F.col("kind").isin(*rewind_kinds), F.col("seq"))).alias(
                "rewound_at"
            ),
        )
    )
    discarded = _aggregate_preceding_messages(messages, "rewound_at", F.max).filter(
        F.array_max("earlier") > F.col("seq")
    )
    return messages.join(
        stored(discarded.select("message")),
        _message_key() == F.col("message"),
        "left_anti",
    ).select(
        "conv_id", "seq", "message_id", _text_or_empty("role").alias("role"), "text"
    )


def render(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_chars: int = 2**20,
) -> DataFrame:
    """Render the output of `resolve_final_messages` as `conv_id`, `part`, `text` and `loss_spans`.

    Loss spans are end-exclusive code point ranges covering the message text of the `loss_roles`. A
    conversation is a single row (part 0) unless it exceeds `part_chars`, in which case it is split
    into parts at turn boundaries to bound the row size.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<\\n"))
    header = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    body = escape(F.col("text"))
    turns = messages.select(
        "conv_id",
        "seq",
        "message_id",
        F.concat(header, body, F.lit(TURN_END)).alias("turn"),
        F.when(F.col("role").isin(*loss_roles), F.length(header)).alias("loss_from"),
    )
    turns = stored(turns.withColumn("chars", F.length("turn")))
    char_offset = F.aggregate(
        "earlier", F.lit(0).cast("long"), lambda acc, chars: acc + chars
    )
    overflow = _aggregate_preceding_messages(turns, "chars", F.sum).filter(
        char_offset >= part_chars
    )
    overflow = stored(
        overflow.select("message", F.floor(char_offset / part_chars).alias("part"))
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("seq"), F.asc_nulls_last("message_id")
    )
    span = F.struct(
        (F.col("end") - F.col("chars") + F.col("loss_from")).alias("start"),
        (F.col("end") - len(TURN_END)).alias("end"),
    )
    spans = F.array_sort(F.collect_list(F.when(F.col("loss_from").isNotNull(), span)))
    text = F.array_join(
        F.array_sort(F.collect_list(F.struct("end", "turn")))["turn"], ""
    )
    return (
        turns.join(overflow, _message_key() == F.col("message"), "left")
        .fillna({"part": 0})
        .withColumn(
            "end",
            F.sum("chars").over(part_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("conv_id", "part")
        .agg(text.alias("text"), spans.alias("loss_spans"))
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """Apply `resolve_final_messages` and `render` to an event log. Empty input returns no rows."""
    return render(resolve_final_messages(events))


def parse_turns(text: Column) -> Column:
    """Parse a rendered conversation into the `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header_chars = F.instr(turn, "\n")
        body_chars = F.length(turn) - header_chars - len(TURN_END)
        return F.struct(
            unescape(F.left(turn, header_chars - 1)).alias("role"),
            unescape(F.substring(turn, header_chars + 1, body_chars)).alias("text"),
        )

    turns = F.split(text, rf"\Q{TURN_START}\E")
    return F.transform(F.filter(turns, lambda _, position: position > 0), parse_turn)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the rendered text covered by `spans`."""
    span_texts = F.transform(
        spans,
        lambda span: unescape(F.substring(text, span.start + 1, span.end - span.start)),
    )
    return F.array_join(span_texts, "")
