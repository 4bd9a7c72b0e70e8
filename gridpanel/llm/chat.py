"""Chat transcripts as training text with a loss mask, and back.

A turn's content is a list of typed parts. A visitor turns each part into text: texts are
escaped, neighbouring ones as one text, and images, audio and documents become placeholders in their order, while the
attachment's reference and the number of tokens it will expand to are recorded. Control
strings of the template that occur inside texts or roles are broken up with a backslash, so
they never act as control strings and the original can be restored. Every turn is formatted
by itself with column expressions; a conversation's text is its turns in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTACHMENTS = ("image", "audio", "document")
PART = "struct<kind:string,text:string,source:string,width:int,height:int,seconds:double,pages:int>"
# The control strings: <s> </s> [INST] [/INST] <|image|> <|audio|> <|document|>
_CONTROL = r"(?<=<)(?=/?s>|\|(?:image|audio|document)\|>)|(?<=\[)(?=/?INST\])"
_HEADER = r"(?s)^\[INST\]([^\n]*)\n(.*)\[/INST\]$"
_REPLY = r"(?s)^<s>(.*)</s>$"


def escape(text: Column) -> Column:
    """Text in which no control string occurs; `unescape` restores it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def escape_role(role: Column) -> Column:
    """As `escape`, with line ends written as a backslash and n, so that a role is one line."""
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    # Between doubled backslashes, a single one never stands before another.
    between = F.transform(F.split(role, r"\\\\"), lambda x: F.replace(
        F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\"), F.lit("")))
    return F.array_join(between, "\\")


class PartVisitor:
    """What each kind of part becomes: (text, number of tokens its placeholder expands to).

    Subclass it for other encoders. Unknown kinds are read as text.
    """

    def __init__(self, patch: int = 28, audio_tokens_per_second: int = 25, tokens_per_page: int = 256):
        self.patch, self.per_second, self.per_page = patch, audio_tokens_per_second, tokens_per_page

    def text(self, part: Column) -> Column:
        return F.coalesce(part["text"], F.lit(""))

    def image_tokens(self, part: Column) -> Column:
        return F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)

    def audio_tokens(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * self.per_second)

    def document_tokens(self, part: Column) -> Column:
        return part["pages"].cast("long") * self.per_page

    def visit(self, done: Column, part: Column) -> Column:
        """Adds a part to what came before: finished text, and text that may still go on."""
        closed = F.concat(done["text"], escape(done["open"]), F.lit("<|"), part["kind"], F.lit("|>"))
        return F.when(part["kind"].isin(*ATTACHMENTS), F.struct(closed.alias("text"), F.lit("").alias("open"))).otherwise(
            F.struct(done["text"].alias("text"), F.concat(done["open"], self.text(part)).alias("open")))

    def body(self, content: Column) -> Column:
        """All parts in order: placeholders, with the escaped texts between them."""
        return F.aggregate(content, F.struct(F.lit("").alias("text"), F.lit("").alias("open")), self.visit,
                           lambda done: F.concat(done["text"], escape(done["open"])))

    def attachment(self, part: Column) -> Column:
        tokens = F.when(part["kind"] == "image", self.image_tokens(part)).when(
            part["kind"] == "audio", self.audio_tokens(part)).otherwise(self.document_tokens(part))
        return F.struct(part["kind"].alias("kind"), part["source"].alias("source"),
                        F.coalesce(tokens, F.lit(1)).cast("long").alias("tokens"))


def text_content(text: str = "text") -> Column:
    """The content of a turn that is one text part."""
    absent = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"), absent.alias("source"),
                            absent.alias("width"), absent.alias("height"), absent.alias("seconds"),
                            absent.alias("pages"))).cast(f"array<{PART}>")


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """Format turns(conv_id, turn, role, content: array of parts), one row per turn.

    Returns conv_id, turn, formatted, loss_start and loss_length (characters of formatted
    that are trained on: the reply of role `assistant`; length 0 for others) and attachments
    (kind, source, tokens) in the order of their placeholders. A NULL role is an empty one,
    NULL content and text are empty, an attachment of unknown size counts as one token.
    Repeated rows give repeated turns; other columns are ignored.
    """
    visitor = visitor or PartVisitor()
    content = F.coalesce("content", F.array().cast(f"array<{PART}>"))
    body = visitor.body(content)
    reply = F.coalesce(F.col("role") == "assistant", F.lit(False))
    role = escape_role(F.coalesce("role", F.lit("")))
    return turns.select("conv_id", "turn", body.alias("_body"), reply.alias("_reply"), role.alias("_role"),
                        F.transform(F.filter(content, lambda p: p["kind"].isin(*ATTACHMENTS)),
                                    visitor.attachment).alias("attachments")).select(
        "conv_id", "turn",
        F.when(F.col("_reply"), F.concat(F.lit("<s>"), "_body", F.lit("</s>")))
        .otherwise(F.concat(F.lit("[INST]"), "_role", F.lit("\n"), "_body", F.lit("[/INST]"))).alias("formatted"),
        F.when(F.col("_reply"), 3).otherwise(0).alias("loss_start"),
        F.when(F.col("_reply"), F.length("_body")).otherwise(0).alias("loss_length"), "attachments")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: role, texts (one more than there are placeholders, in
    order around them) and loss_text (the text under the loss mask)."""
    reply = F.col("formatted").startswith("<s>")
    body = F.when(reply, F.regexp_extract("formatted", _REPLY, 1)).otherwise(
        F.regexp_extract("formatted", _HEADER, 2))
    parts = lambda text: F.transform(F.split(text, r"<\|(?:image|audio|document)\|>"), unescape)
    masked = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))
    return formatted.select(
        "conv_id", "turn", "attachments", F.length("formatted").cast("long").alias("formatted_chars"),
        F.when(reply, "assistant").otherwise(unescape_role(F.regexp_extract("formatted", _HEADER, 1))).alias("role"),
        parts(body).alias("texts"), F.array_join(parts(masked), "").alias("loss_text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of `read_turns`: its length and digests of what it says.

    turns_sha256 covers role, line end, text, line end of each turn, loss_sha256 the loss
    texts. Turns are ordered by turn, role and text, NULL first. A conversation streams
    through one task, since a digest is sequential, but only its running digests are held.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> tuple:
            return current, n, said.hexdigest(), chars, loss.hexdigest(), length

        started, current = False, None
        for batch in batches:
            out = []
            for conv, role, text, masked, size in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or conv != current:
                    if started:
                        out.append(close())
                    started, current, n, chars, length = True, conv, 0, 0, 0
                    said, loss = hashlib.sha256(), hashlib.sha256()
                said.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                loss.update(masked.encode("utf-8", "surrogatepass"))
                n, chars, length = n + 1, chars + len(masked), length + size
            yield table(out)
        yield table([close()] if started else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds)], names=names)

    text = F.array_join("texts", "")
    return (turns.select(F.col("conv_id").cast("long"), "turn", "role", text.alias("text"), "loss_text", "formatted_chars")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long"))
