"""Turn rows of chat turns into training texts with loss masks, and read them back. Built-in functions only."""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.common import let, ordered_concat
from clausemill.llm.conversations import TURNS_PER_PART, group_into_parts, number_turns
from clausemill.llm.relational import alias_columns


@dataclass(frozen=True)
class ChatTemplate:
    """A speaker's turn is written ``<turn>role<say>text<more>text</turn>`` and a line break.

    Inside a text, a marker gets a backslash after its first character, and so does one that has backslashes
    there already. That is reversible, and leaves all other text, code and formulas included, as it is.
    """

    turn_start: str = "<turn>"
    text_start: str = "<say>"
    text_break: str = "<more>"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        markers, lead = astuple(self), self.turn_start[:1]
        well_formed = all(
            len(marker) > 1 and marker.rfind(lead) == 0 and "\\" not in marker
            for marker in markers
        )
        distinct = sum(
            one.startswith(other) for one in markers for other in markers
        ) == len(markers)
        if not (well_formed and distinct) or lead == "\n":
            raise ValueError(
                "Markers must start with one character that they hold nowhere else and that is no line break, "
                "hold no backslash, and not begin with each other."
            )

    def escape(self, text: Column) -> Column:
        lead = re.escape(self.turn_start[0])
        return F.regexp_replace(text, rf"{lead}{self._marker_ahead()}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        lead = re.escape(self.turn_start[0])
        return F.regexp_replace(text, rf"({lead})\\{self._marker_ahead()}", "$1")

    def _marker_ahead(self) -> str:
        return rf"(?=\\*+(?:{'|'.join(re.escape(marker[1:]) for marker in astuple(self))}))"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Write out each conversation, with adjacent turns of one role merged under one header.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``part``, ``is_last``, ``text`` and
    ``loss_spans``: the code point ranges, from 0 and end exclusive, of the texts that ``loss_roles`` said.
    A part holds ``turns_per_part`` rows, so an ordinary conversation is its part 0 and an endless one is never
    gathered in one task. Each part knows the roles next to it, so the parts' texts, in order, make the same whole
    conversation however it is cut.

    A null role or text is empty, and rows with a null ``conv_id`` are one conversation. Rows without a turn
    number come last. Rows with equal numbers all stay, ordered by role and text.
    No text is cut. Other columns are ignored, and an empty table gives no rows.
    """
    lanes = number_turns(turns, turns_per_part, nulls_first=False)
    gathered = reduce(
        DataFrame.union,
        (
            group_into_parts(lane.turns, turns_per_part, "role", "text")
            for lane in lanes
        ),
    )
    merged = gathered.withColumn("blocks", _merge_same_roles(F.col("turns")))
    laid_out = merged.withColumn(
        "pieces", _render_segments(F.col("blocks"), template, loss_roles)
    )
    text = F.array_join(
        F.transform(
            "pieces", lambda piece: F.concat(piece.before, piece.text, piece.after)
        ),
        "",
    )
    written = {
        "is_last": F.isnull("after"),
        "text": text,
        "loss_spans": _loss_spans(F.col("pieces")),
    }
    return laid_out.select("conv_id", "part", *alias_columns(written))


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a whole formatted conversation as they were before merging: ``array<struct<role, text>>``."""

    def turns_of(halves: Column) -> Column:
        role = template.unescape(
            F.substr(halves[0], F.lit(len(template.turn_start) + 1))
        ).alias("role")
        texts = F.split(halves[1], re.escape(template.text_break))
        return F.transform(
            texts, lambda said: F.struct(role, template.unescape(said).alias("text"))
        )

    blocks = F.array_remove(F.split(text, re.escape(template.turn_end) + "\n"), "")
    return F.flatten(
        F.transform(
            blocks,
            lambda block: let(F.split(block, re.escape(template.text_start)), turns_of),
        )
    )


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    masked = F.transform(
        loss_spans, lambda span: F.substr(text, span.start + 1, span.end - span.start)
    )
    return F.array_join(F.transform(masked, template.unescape), "")


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what can be read back from the output of ``format_chats``.

    A digest needs its input as one value, so conversations of several parts are put together here. The others
    are read where they lie, and their texts are not shuffled again.
    """

    def findings(text: Column, loss: Column) -> Column:
        def of_turns(turns: Column) -> Column:
            lines = F.transform(
                turns,
                lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
            )
            return F.struct(
                F.size(turns).cast("long").alias("n_turns"),
                F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                F.length(loss).cast("long").alias("loss_chars"),
                F.sha2(loss, 256).alias("loss_sha256"),
                F.length(text).cast("long").alias("formatted_chars"),
            )

        return let(parse_turns(text, template), of_turns)

    is_whole = F.col("is_last") & (F.col("part") == 0)
    texts = {name: F.col(name) for name in ("text", "loss")}
    conversations = (
        formatted.withColumn(
            "loss", extract_loss_text(F.col("text"), F.col("loss_spans"), template)
        )
        .withColumn("found", F.when(is_whole, findings(**texts)))
        .withColumns({name: F.when(~is_whole, text) for name, text in texts.items()})
        .groupBy("conv_id")
        .agg(
            F.max("found").alias("found"),
            *(ordered_concat("", name, ["part"]).alias(name) for name in texts),
        )
    )
    return conversations.select(
        "conv_id", F.inline(F.array(F.coalesce("found", findings(**texts))))
    )


def _merge_same_roles(turns: Column) -> Column:
    def add(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        extended = last.withField("texts", F.array_append(last.texts, turn.text))
        begun = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        merged = F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended)
        return F.when(last.role == turn.role, merged).otherwise(
            F.array_append(blocks, begun)
        )

    return F.aggregate(
        turns, F.array().cast("array<struct<role: string, texts: array<string>>>"), add
    )


def _render_segments(
    blocks: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Every escaped text, with the markup before and after it. A block may go on from, or into, another part."""

    def pieces_of(block: Column, number: Column) -> Column:
        began_earlier = (number == 0) & (block.role == F.col("before.role"))
        goes_on = (number == F.size(blocks) - 1) & (block.role == F.col("after.role"))
        header = F.concat(
            F.lit(template.turn_start),
            template.escape(block.role),
            F.lit(template.text_start),
        )
        opening = F.when(began_earlier, template.text_break).otherwise(header)
        closing = F.when(goes_on, "").otherwise(template.turn_end + "\n")
        return F.transform(
            block.texts,
            lambda text, place: F.struct(
                F.when(place == 0, opening)
                .otherwise(template.text_break)
                .alias("before"),
                template.escape(text).alias("text"),
                F.when(place == F.size(block.texts) - 1, closing)
                .otherwise("")
                .alias("after"),
                block.role.isin(list(loss_roles)).alias("has_loss"),
            ),
        )

    return F.flatten(F.transform(blocks, pieces_of))


def _loss_spans(pieces: Column) -> Column:
    def advance(state: Column, piece: Column) -> Column:
        start = state.offset + F.length(piece.before)
        end = start + F.length(piece.text)
        extended = F.array_append(
            state.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(piece.has_loss, extended).otherwise(state.spans)
        return F.struct(
            (end + F.length(piece.after)).alias("offset"), spans.alias("spans")
        )

    no_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        pieces, F.struct(F.lit(0).alias("offset"), no_spans.alias("spans")), advance
    ).spans
