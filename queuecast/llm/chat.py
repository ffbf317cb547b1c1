r"""Convert conversations into training examples, one per assistant reply.

Each turn is rendered as `<turn>role\ntext</turn>\n`. Any `<turn` or `</turn` in the text, with zero or more
backslashes after the `<`, is escaped by inserting one more backslash. This prevents delimiter injection and
lets the text round-trip exactly. Roles are URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
# Longer conversations are repartitioned across tasks in small chunks of examples.
MAX_TURNS_WITHOUT_SHUFFLE = 64
EXAMPLES_PER_ROW = 32


def expand_prefix_targets(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per `target_role` turn: the conversation through that turn, with loss only on its text.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. The result has `conv_id`,
    `n_turns` (the example's turn count), `text`, the loss mask [`loss_start`, `loss_end`) as zero-based code
    point offsets, and `is_whole` (true if no turn follows). With `keep_unanswered`, a conversation that does not
    end in a reply also produces one example of all its turns with an empty mask, so that no turn is dropped.

    Turns are ordered by `turn` (nulls last), then by role and text. A null role or text is treated as empty,
    duplicate rows are kept as separate turns, and rows with a null ID form one conversation. A conversation's last
    example contains nearly all of it, so collecting its turns takes no more memory than one output row. Only
    long conversations are shuffled a second time, to distribute their examples across tasks.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns_agg = F.collect_list(F.struct(F.col("turn").isNull(), "turn", role, text))
    conversations = turns.groupBy("conv_id").agg(turns_agg.alias("turns"))

    def build_example_spec(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == target_role
        is_last = index + 1 == F.size("turns")
        target_length = F.when(is_reply, F.length(escape(turn["text"]))).otherwise(0)
        spec = F.struct(
            (index + 1).alias("n_turns"),
            target_length.alias("trained"),
            is_last.alias("is_whole"),
        )
        return F.when(is_reply | (is_last & keep_unanswered), spec)

    def prepare_conversations(condition: Column) -> DataFrame:
        ordered = conversations.filter(condition).withColumn(
            "turns", F.sort_array("turns")
        )
        specs = F.array_compact(F.transform("turns", build_example_spec))
        return ordered.select(
            "conv_id",
            F.transform("turns", _render_turn).alias("rendered"),
            specs.alias("examples"),
        )

    is_long = F.size("turns") > MAX_TURNS_WITHOUT_SHUFFLE
    examples = (
        prepare_conversations(~is_long)
        .union(_repartition_examples(prepare_conversations(is_long)))
        .select("conv_id", "rendered", F.inline("examples"))
    )
    rendered_examples = examples.withColumn(
        "text", F.array_join(F.slice("rendered", 1, F.col("n_turns")), "")
    )
    loss_end = F.length("text").cast("long") - len(CLOSE)
    return rendered_examples.select(
        "conv_id",
        F.col("n_turns").cast("long"),
        "text",
        (loss_end - F.col("trained")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )


def parse_turns(example_text: Column) -> Column:
    """Parse an example's text into an array of (`role`, `text`) structs, one per turn."""

    def parse_turn(rendered_turn: Column) -> Column:
        parts = F.split(F.substr(rendered_turn, F.lit(len(OPEN) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(example_text, CLOSE), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return unescape(F.substring("text", start + 1, end - start))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def _repartition_examples(conversations: DataFrame) -> DataFrame:
    """Chunk and repartition each conversation's `examples`, keeping only the `rendered` turns each chunk needs."""
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("examples"), F.lit(1)), F.lit(EXAMPLES_PER_ROW)
    )
    return (
        conversations.withColumn("first", F.explode(chunk_starts))
        .withColumn("examples", F.slice("examples", F.col("first"), EXAMPLES_PER_ROW))
        .withColumn("rendered", F.slice("rendered", 1, F.array_max("examples.n_turns")))
        .repartition("conv_id", "first")
        .drop("first")
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(OPEN),
        F.url_encode(turn["role"]),
        F.lit("\n"),
        escape(turn["text"]),
        F.lit(CLOSE),
    )
