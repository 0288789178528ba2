"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is trainable.  The template marks turns with
control strings; whatever looks like a control string inside a role or a text
is escaped with a backslash and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
REPLY_ROLE = "assistant"

# Openings of the control strings of common chat templates: <|...|>, <s>, </s>, [INST] and [/INST].
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string of ``text``."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def expand_replies(turns: DataFrame) -> DataFrame:
    """One example for each assistant turn of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, position (of the example's last turn, from 1), is_last,
    formatted, and the trainable span [loss_start, loss_end) of ``formatted`` in
    code points, which holds the reply and nothing else.

    * Turns are ordered by turn, then role and text; a null turn comes first.
    * A null role or text counts as empty.  Repeated rows are repeated turns.
    * Turns after the last reply (or all, if there is no reply) come as one more
      example with an empty span, so no turn is lost.
    * An empty table gives no examples.

    An example holds its conversation up to the reply, so one conversation must
    fit into one string; conversations are dealt out by conv_id in one shuffle.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("row"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    marked = grouped.select(
        "conv_id",
        F.transform("rows", lambda r: r["role"] == REPLY_ROLE).alias("replies"),
        F.transform("rows", lambda r: F.concat(F.lit(TURN), escape(r["role"]), F.lit(TEXT))).alias("heads"),
        F.transform("rows", lambda r: escape(r["text"])).alias("texts"),
    )
    n = F.size("texts")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: F.element_at("replies", i) | (i == n))
    examples = marked.withColumn("position", F.explode(ends))
    before = F.slice(
        F.zip_with("heads", "texts", lambda h, t: F.concat(h, t, F.lit(END))), F.lit(1), F.col("position") - 1
    )
    context = F.concat(F.array_join(before, ""), F.element_at("heads", F.col("position")))
    text = F.element_at("texts", F.col("position"))
    built = examples.select(
        "conv_id",
        "position",
        (F.col("position") == n).alias("is_last"),
        context.alias("context"),
        text.alias("text"),
        F.element_at("replies", F.col("position")).alias("is_reply"),
    )
    start = F.length("context")
    return built.select(
        "conv_id",
        "position",
        "is_last",
        F.concat("context", "text", F.lit(END)).alias("formatted"),
        start.alias("loss_start"),
        F.when(F.col("is_reply"), start + F.length("text")).otherwise(start).alias("loss_end"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Digests of whole conversations, parsed from the examples of ``expand_replies``.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per
    turn), loss_chars and loss_sha256 (of all trainable text in order), and
    formatted_chars over all examples.
    """
    parts = F.split("formatted", r"<\|end\|>", -1)
    turns = F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda p: F.concat(
            unescape(F.substring_index(F.substring(p, len(TURN) + 1, 2**31 - 1), TEXT, 1)),
            F.lit("\n"),
            unescape(F.substring_index(p, TEXT, -1)),
            F.lit("\n"),
        ),
    )
    trained = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.select(
        "conv_id",
        F.when(F.col("is_last"), F.struct((F.size(parts) - 1).alias("n"), F.sha2(F.array_join(turns, ""), 256).alias("sha"))).alias("whole"),
        F.struct("position", trained.alias("text")).alias("trained"),
        F.length("formatted").alias("chars"),
    )
    per_conversation = read.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.array_join(F.sort_array(F.collect_list("trained"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return per_conversation.select(
        "conv_id",
        F.col("whole.n").cast("long").alias("n_turns"),
        F.col("whole.sha").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
