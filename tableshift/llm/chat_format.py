"""Chat formatting with a grammar that is read back.

A conversation is rendered as one string. Each turn stands between the control
strings of its role::

    [INST]a user's text[/INST]  <s>an assistant's text</s>  [ROLE:name]any other[/ROLE]

Every turn is parsed again after it is rendered. If the parser doesn't return
the source text, the text holds something that reads like a control string;
each of these gets a backslash after its first character, which the parser
takes away again. The whole conversation is then parsed once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_REST = r"(/?INST\]|/?s>|ROLE:|/ROLE\])"
_CONTROL = r"([\[<])(\\*)" + _REST
_ESCAPED = r"([\[<])\\(\\*)" + _REST
_TURN = r"(?s)(\[INST\]|<s>|\[ROLE:[^\]]*\])(.*?)(\[/INST\]|</s>|\[/ROLE\])"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_CONTROL), F.lit(r"$1\\$2$3"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit("$1$2$3"))


def _marks(role: Column) -> tuple[Column, Column]:
    opening = (F.when(role == "user", "[INST]").when(role == "assistant", "<s>")
                .otherwise(F.concat(F.lit("[ROLE:"), F.url_encode(role), F.lit("]"))))
    return opening, F.when(role == "user", "[/INST]").when(role == "assistant", "</s>").otherwise("[/ROLE]")


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as structs of role and text."""
    def role(opening: Column) -> Column:
        return (F.when(opening == "[INST]", "user").when(opening == "<s>", "assistant")
                 .otherwise(F.url_decode(F.regexp_extract(opening, r"^\[ROLE:([^\]]*)\]$", 1))))

    openings, texts = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(i)) for i in (1, 2))
    return F.zip_with(openings, texts, lambda o, t: F.struct(role(o).alias("role"), _unescape(t).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, formatted, loss_spans (start, from 0, and length of every
    assistant text in characters of ``formatted``, escapes included), turns
    (role and text as parsed back from ``formatted``) and round_trip (they equal
    the source). Turns are ordered by turn, null last; ties by role and text, so
    repeated rows follow each other and all stay. Null roles and texts count as
    empty; rows with a null conv_id form one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    opening, closing = _marks(F.col("role"))
    parsed = parse_turns(F.concat(opening, "text", closing))
    same = (F.size(parsed) == 1) & (parsed[0]["text"] == F.col("text"))
    rows = rows.withColumn("body", F.when(same, F.col("text")).otherwise(_escape(F.col("text"))))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rendered = F.concat(opening, "body", closing)
    end = F.sum(F.char_length(rendered)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    start = end - F.char_length(closing) - F.char_length("body")
    placed = rows.select("conv_id", F.struct(
        F.row_number().over(order).alias("at"), rendered.alias("rendered"), start.alias("start"),
        F.char_length("body").cast("bigint").alias("length"), "role", "text").alias("turn"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("source"))
    spans = F.transform(F.filter("source", lambda x: x["role"] == "assistant"),
                        lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length")))
    expected = F.transform("source", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    return (whole.select("conv_id", F.array_join("source.rendered", "").alias("formatted"),
                         spans.alias("loss_spans"), expected.alias("expected"))
                 .withColumn("turns", parse_turns(F.col("formatted")))
                 .select("conv_id", "formatted", "loss_spans", "turns",
                         (F.col("turns") == F.col("expected")).alias("round_trip")))


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, without escapes, nothing in between."""
    return F.array_join(F.transform(spans, lambda s: _unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, to compare them across systems:
    the turns read back, the text under the loss mask, and their lengths."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = conversations.withColumn("masked", masked_text(F.col("formatted"), F.col("loss_spans")))
    return masked.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("masked").cast("bigint").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "round_trip")
