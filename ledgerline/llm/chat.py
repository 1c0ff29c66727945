"""Chat conversations as training text, with DataFrame functions only.

Every turn becomes::

    ### role
    text
    </turn>

Control strings inside a text get a backslash in front, and backslashes that already stand there are doubled,
so the text can be restored exactly.  A text may consist of typed parts: images, audio and documents
become numbered placeholders, and their references and token counts are recorded beside the text.  Text parts are
escaped as one, so that neighbours can't form a control string, and backslashes in front of a placeholder are doubled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CONTROL = r"(###|</turn>|<part:)"
_END = "\n</turn>\n"
#: While parts are joined or split, a placeholder begins with _PLACE, and _MARK stands for its first character in texts.
_PLACE, _MARK = "\x01p", "\x01t"
#: Characters that an attachment's type may not contain as they are.
_RESERVED = "<>#\n\x01"
#: Tokens that one attachment takes up once a model's encoder has expanded it.
EXPANDED_TOKENS = {"image": 576, "audio": 750, "document": 1024}


def escape(text: Column) -> Column:
    """Text without bare control strings: n backslashes in front of one become 2n + 1."""
    return F.regexp_replace(text, r"(?<!\\)(\\*+)" + _CONTROL, r"$1$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given; placeholders stay, with the backslashes in front of them halved."""
    return F.regexp_replace(text, r"(?<!\\)(?=\\*+" + _CONTROL + r")(\\*)\2\\?" + _CONTROL, "$2$3")


def _encode(text: Column, characters: str) -> Column:
    """Text with the given characters, and percent signs, as ``%XX``."""
    for c in "%" + characters:
        text = F.replace(text, F.lit(c), F.lit(f"%{ord(c):02X}"))
    return text


def _decode(text: Column, characters: str) -> Column:
    for c in characters + "%":
        text = F.replace(text, F.lit(f"%{ord(c):02X}"), F.lit(c))
    return text


def text_part(text: Column) -> Column:
    """A plain text as an array of one content part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref")))


def flatten_parts(parts: Column, expanded_tokens: Mapping[str, int] = EXPANDED_TOKENS) -> tuple[Column, Column]:
    """(escaped text, attachments) of an array of parts (type, text, ref).

    Text parts are joined; any other part becomes ``<part:N:type>``, N counting the parts from 0, and an
    attachment (position, type, ref, tokens).  Types without a known size count 0 tokens.  Null parts, types
    and texts are empty texts.
    """
    sizes = F.create_map(*[F.lit(x) for pair in expanded_tokens.items() for x in pair])
    typed = F.transform(
        F.coalesce(parts, F.array()),
        lambda p, k: F.struct(
            k.alias("position"), F.coalesce(p["type"], F.lit("text")).alias("type"), F.coalesce(p["text"], F.lit("")).alias("text"),
            p["ref"].alias("ref"),
        ),
    )
    placeholder = lambda p: F.concat(F.lit(_PLACE), p["position"].cast("string"), F.lit(":"), _encode(p["type"], _RESERVED), F.lit(">"))
    marked = lambda t: F.replace(t, F.lit("\x01"), F.lit(_MARK))
    joined = escape(F.array_join(F.transform(typed, lambda p: F.when(p["type"] == "text", marked(p["text"])).otherwise(placeholder(p))), ""))
    bordered = F.regexp_replace(joined, r"(?<!\\)(\\++)" + _PLACE, "$1$1" + _PLACE)
    text = F.replace(F.replace(bordered, F.lit(_PLACE), F.lit("<part:")), F.lit(_MARK), F.lit("\x01"))
    attachments = F.transform(
        F.filter(typed, lambda p: p["type"] != "text"),
        lambda p: F.struct(p["position"], p["type"], p["ref"], F.coalesce(sizes[p["type"]], F.lit(0)).alias("tokens")),
    )
    return text, attachments


def read_parts(text: Column) -> Column:
    """The parts (position, type, text) of a text that :func:`flatten_parts` wrote.

    Neighbouring text parts come back as one, without a position, and empty ones are left out.
    """
    marked = F.replace(text, F.lit("\x01"), F.lit(_MARK))
    # A placeholder has an even number of backslashes in front of it, an escaped control string an odd one.
    placed = F.regexp_replace(marked, r"(?<!\\)(?=\\*+<part:)(\\*)\1<part:", "$1" + _PLACE)
    part = lambda position, kind, content: F.struct(position.cast("int").alias("position"), kind.alias("type"), content.alias("text"))
    plain = lambda t: part(F.lit(None), F.lit("text"), F.replace(t, F.lit(_MARK), F.lit("\x01")))

    def pieces(piece: Column, k: Column) -> Column:
        head = F.substring_index(piece, ">", 1)
        position = F.substring_index(head, ":", 1)
        kind = _decode(F.substr(head, F.length(position) + 2), _RESERVED)
        return F.when(k == 0, F.array(plain(piece))).otherwise(
            F.array(part(position, kind, F.lit("")), plain(F.substr(piece, F.length(head) + 2)))
        )

    found = F.flatten(F.transform(F.split(unescape(placed), _PLACE), pieces))
    return F.filter(found, lambda p: (p["type"] != "text") | (p["text"] != ""))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    Returns conv_id, n_turns, ``formatted``, ``loss_spans`` (start and end, in characters of ``formatted``, of
    every text of the role ``learn_from``) and ``attachments`` with their turn.  Turns go by ``turn``, nulls
    first; rows with the same turn all stay, by role and text.  A null role is an empty one, and rows with a
    null conv_id form one conversation.
    """
    text, attachments = flatten_parts(F.col("parts"))
    role = F.coalesce("role", F.lit(""))
    # A role ends at the first line break, so its own are written otherwise.
    header = F.concat(F.lit("### "), _encode(role, "\n"), F.lit("\n"))
    rows = turns.select("conv_id", "turn", role.alias("role"), header.alias("header"), text.alias("content"), attachments.alias("attachments"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    size = F.length("header") + F.length("content") + F.lit(len(_END))
    placed = rows.withColumn("at", F.row_number().over(order)).withColumn("end", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.col("end") - F.lit(len(_END))
    gathered = placed.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    "at", "role", F.concat("header", "content", F.lit(_END)).alias("block"),
                    (last - F.length("content")).alias("start"), last.alias("stop"), "turn", "attachments",
                )
            )
        ).alias("turns"),
    )
    return gathered.select(
        "conv_id",
        "n_turns",
        F.array_join(F.col("turns.block"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == learn_from), lambda t: F.struct(t["start"].alias("start"), t["stop"].alias("end"))).alias("loss_spans"),
        F.flatten(
            F.transform("turns", lambda t: F.transform(t["attachments"], lambda a: F.struct(t["turn"].alias("turn"), a["position"], a["type"], a["ref"], a["tokens"])))
        ).alias("attachments"),
    )


def _turns(formatted: Column, name: str, read: Callable[[Column], Column]) -> Column:
    blocks = F.split(formatted, _END)
    header = lambda b: F.substring_index(b, "\n", 1)
    return F.transform(
        F.slice(blocks, 1, F.size(blocks) - 1),
        lambda b: F.struct(_decode(F.substr(header(b), F.lit(5)), "\n").alias("role"), read(F.substr(b, F.length(header(b)) + 2)).alias(name)),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, texts restored; placeholders stay as written."""
    return _turns(formatted, "text", unescape)


def read_typed_turns(formatted: Column) -> Column:
    """The (role, parts) turns of a formatted conversation, parts as :func:`read_parts` gives them."""
    return _turns(formatted, "parts", read_parts)


def learnt_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, restored, in order."""
    return F.transform(loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts (conv_id, turn, role, text) and describe what the output holds.

    ``turns_sha256`` digests role and text of every turn and ``loss_sha256`` all text under the loss mask, both
    read back from the formatted text.
    """
    chats = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    told = chats.select("conv_id", "n_turns", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learnt_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learnt"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(lines, "UTF-8"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learnt", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
