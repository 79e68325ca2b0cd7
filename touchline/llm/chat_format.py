r"""Chat formatting: fold a log of conversation events into final messages and
render them as one training text per conversation.

Events carry ``conv_id``, ``turn`` (position of a message), ``seq`` (order of the
events of a turn), ``kind``, ``role`` and ``text``. The kinds are:

* ``message``: a message starts, with its first text;
* ``delta``: streamed text is appended to the message;
* ``edit``: the text replaces all text of the message so far;
* ``regenerate``: the text so far is discarded and a new answer starts.

A rendered turn is ``<s>[INST]role[/INST]text</s>``. Control strings inside a role
or text get a backslash after their first character (``</s>`` becomes ``<\/s>``,
``<\/s>`` becomes ``<\\/s>``), which reading back removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """Make control strings harmless; ``unescape`` restores the text exactly."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _fold(events: Column) -> Column:
    """Final role and text of one message from its events in order."""
    last_reset = F.array_max(F.transform(events, lambda e, i: F.when(e["kind"] != "delta", i).otherwise(0)))
    return F.struct(
        F.coalesce(F.get(F.filter(events["role"], lambda r: r.isNotNull()), 0), F.lit("")).alias("role"),
        F.array_join(F.slice(events, last_reset + 1, F.size(events))["text"], "").alias("text"))


def fold_events(events: DataFrame) -> DataFrame:
    """One row per conversation with its final ``messages``, an array of role and text.

    Events are ordered by turn, then seq, then kind, role and text, so ties and
    repeated rows give the same result in every run; nulls come first. Every
    ``message`` event starts a message of its own, repeated ones too; a turn
    whose log lost its start begins with its first event. Null text counts as
    empty, a message without a role has an empty one, an unknown or null kind
    counts as ``message``. Other columns are ignored and an empty log gives no
    conversations. All events of a conversation meet in one row, since its
    training text is one value.
    """
    kind = F.when(F.col("kind").isin("delta", "edit", "regenerate"), F.col("kind")).otherwise("message")
    rank = F.when(kind == "message", 0).otherwise(1)
    event = F.struct("turn", "seq", rank.alias("rank"), kind.alias("kind"), "role",
                     F.coalesce("text", F.lit("")).alias("text"))
    log = F.col("log")
    starts_here = lambda e, i: ((i == 0) | (e["kind"] == "message")
                                | ~e["turn"].eqNullSafe(F.get(log, F.greatest(i - 1, F.lit(0)))["turn"]))
    starts = F.filter(F.transform(log, lambda e, i: F.when(starts_here(e, i), i)), lambda i: i.isNotNull())
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size(log)))
    return (events.groupBy("conv_id").agg(F.sort_array(F.collect_list(event)).alias("log"))
            .withColumn("starts", starts)
            .withColumn("spans", F.arrays_zip(F.col("starts").alias("start"), ends.alias("end")))
            .select("conv_id", F.transform("spans", lambda s: _fold(
                F.slice(log, s["start"] + 1, s["end"] - s["start"]))).alias("messages")))


def format_chats(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render conversations as ``conv_id``, ``formatted`` and ``loss_mask``.

    ``loss_mask`` has one boolean per rendered turn: true where the text between
    the turn's header and its end mark is trained on, which holds for turns of
    ``trained_role``. Odd rows are treated as ``fold_events`` states.
    """
    turn = lambda m: F.concat(F.lit("<s>[INST]"), escape(m["role"]), F.lit("[/INST]"),
                              escape(m["text"]), F.lit("</s>"))
    return fold_events(events).select(
        "conv_id", F.array_join(F.transform("messages", turn), "").alias("formatted"),
        F.transform("messages", lambda m: m["role"] == trained_role).alias("loss_mask"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back: ``conv_id``, ``turns`` (array of role, text
    and ``trained``) and ``formatted_chars``."""
    pieces = F.split("formatted", "</s>")
    bodies = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.split(
        F.substring(p, F.lit(len("<s>[INST]") + 1), F.length(p)), r"\[/INST\]", 2))
    turns = F.transform("bodies", lambda b, i: F.struct(
        unescape(b[0]).alias("role"), unescape(b[1]).alias("text"), F.get("loss_mask", i).alias("trained")))
    return (formatted.withColumn("bodies", bodies)
            .select("conv_id", turns.alias("turns"), F.length("formatted").cast("long").alias("formatted_chars")))


def message_events(conversations: DataFrame) -> DataFrame:
    """The event log of conversations that were saved as finished messages."""
    return conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"),
                                "role", "text")


def formatted_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format saved conversations and digest what the formatted texts say.

    Returns per conversation the number of turns, a hash over all roles and
    texts, and the length and hash of the text that is trained on, all read
    back from the formatted output, and that output's length.
    """
    chats = read_chats(format_chats(message_events(conversations)))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["text"]), "")
    return (chats.withColumn("trained_text", trained)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("trained_text").cast("long").alias("loss_chars"),
                    F.sha2("trained_text", 256).alias("loss_sha256"), "formatted_chars"))
