"""Chat formatting with a grammar round trip.

Conversations are rendered as ``<|im_start|>role\\ntext<|im_end|>\\n`` per turn.
The rendered text is parsed again by a deterministic grammar; where the parser
does not return exactly the source turns (a text holds a control string, or
something that looks like an escape), the conversation is rendered again with
its content escaped, which the parser undoes.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Any string of this shape is a control string to the tokenizer, not only the two above.
CONTROL = r"<\|[A-Za-z0-9_]+\|>"


def _escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the first line feed, so its own line feeds are written as %0A."""
    return _escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(_unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def parse_turns(formatted: Column) -> Column:
    """Turns (role, text) of a rendered conversation, unescaped.

    Control strings split the text; bodies are the pieces at odd positions.
    """
    bodies = F.filter(F.split(formatted, CONTROL, -1), lambda _, i: i % 2 == 1)
    return F.transform(
        bodies,
        lambda body: F.struct(
            _unescape_role(F.substring_index(body, "\n", 1)).alias("role"),
            _unescape(F.substr(body, F.instr(body, "\n") + 1)).alias("text"),
        ),
    )


def _render(turns: Column, escaped: bool) -> Column:
    """Each turn as (head, body, tail), so that lengths can be taken without searching."""
    return F.transform(
        turns,
        lambda t: F.struct(
            F.concat(F.lit(TURN_START), _escape_role(t.role) if escaped else t.role, F.lit("\n")).alias("head"),
            (_escape(t.text) if escaped else t.text).alias("body"),
            F.lit(f"{TURN_END}\n").alias("tail"),
            (t.role == "assistant").alias("loss"),
        ),
    )


def _joined(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.concat(p.head, p.body, p.tail)), "")


def _loss_spans(parts: Column) -> Column:
    """(start, length) in code points, from 0, of every text that counts for the loss."""
    span = "struct<start:bigint,length:bigint>"
    empty = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state.at + F.length(part.head)
        own = F.struct(start.alias("start"), F.length(part.body).cast("bigint").alias("length"))
        return F.struct(
            (start + F.length(part.body) + F.length(part.tail)).cast("bigint").alias("at"),
            F.when(part.loss, F.array_append(state.spans, own)).otherwise(state.spans).alias("spans"),
        )

    return F.aggregate(parts, empty, step, lambda state: state.spans)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conv_id: ``formatted`` text, ``loss_spans`` and whether content was ``escaped``.

    Takes conv_id, turn, role and text; other columns are ignored.  Turns are
    ordered by turn, then role and text, null turns first.  A null role or text
    counts as empty, repeated rows are repeated turns, and rows with a null
    conv_id form one conversation.  An empty table gives no rows.
    """
    turns = (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
        .select("conv_id", F.transform("rows", lambda r: F.struct(r.role.alias("role"), r.text.alias("text"))).alias("turns"))
    )
    plain = turns.withColumn("plain", _render(F.col("turns"), escaped=False))
    compared = plain.withColumn("escaped", parse_turns(_joined(F.col("plain"))) != F.col("turns"))
    rendered = compared.select(
        "conv_id", "escaped", F.when(F.col("escaped"), _render(F.col("turns"), escaped=True)).otherwise(F.col("plain")).alias("parts")
    )
    return rendered.select("conv_id", _joined(F.col("parts")).alias("formatted"), _loss_spans(F.col("parts")).alias("loss_spans"), "escaped")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what a trainer reads from formatted conversations.

    turns_sha256 covers role and text of every parsed turn, each followed by a
    line feed; loss_chars and loss_sha256 cover the unescaped text under the
    loss spans, joined.
    """
    read = formatted.select(
        "conv_id",
        "formatted",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform("loss_spans", lambda s: _unescape(F.substr("formatted", (s.start + 1).cast("int"), s.length.cast("int")))), ""
        ).alias("loss"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
