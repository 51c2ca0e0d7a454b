"""Chat records of any known layout as training text with a loss mask.

Data sets store a chat as a prompt and a response, as an instruction with an
input, or as a list of messages, each under names of its own.  The nested
field paths of a record, hashed, are its fingerprint.  A layout says
where the turns are in records with that fingerprint; no code looks at names.
Turns are then written with one template:

    <turn user>
    text</turn>

Text that looks like a marker gets a backslash after its ``<`` (one more than
it has), which reading takes away again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Where records hold their turns.

    ``example`` is a record of this layout as JSON; only its field names
    matter.  ``fields`` lists pairs of a role and the path of its text, in
    order; a NULL text gives no turn.  With ``messages``, a path to a list,
    each element is a turn, with its role and text at the two paths of
    ``message``.
    """

    name: str
    example: str
    fields: tuple[tuple[str, str], ...] = ()
    messages: str | None = None
    message: tuple[str, str] = ("$.role", "$.content")


LAYOUTS = (
    Layout("prompt", '{"prompt": "", "response": ""}', (("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("prompt-completion", '{"prompt": "", "completion": ""}', (("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("question", '{"question": "", "answer": ""}', (("user", "$.question"), ("assistant", "$.answer"))),
    Layout("instruction", '{"instruction": "", "output": ""}', (("user", "$.instruction"), ("assistant", "$.output"))),
    Layout(
        "instruction-input", '{"instruction": "", "input": "", "output": ""}',
        (("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")),
    ),
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', messages="$.messages"),
    Layout("conversations", '{"conversations": [{"from": "", "value": ""}]}', messages="$.conversations", message=("$.from", "$.value")),
    Layout("nested", '{"data": {"turns": [{"speaker": {"role": ""}, "text": ""}]}}', messages="$.data.turns", message=("$.speaker.role", "$.text")),
)

#: Other names of the roles, in lower case.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a record (a variant), whatever the order and types of its fields."""
    shape = F.schema_of_variant(record)  # fields are in order of their names
    return F.xxhash64(F.regexp_replace(shape, r": (?!OBJECT<|ARRAY<)[A-Z_]+(\([0-9, ]+\))?", ""))


def layout_turns(record: Column, layout: Layout) -> Column:
    """The turns of a record in a given layout."""
    if layout.messages is None:
        turns = [F.struct(F.lit(role).alias("role"), F.variant_get(record, path, "string").alias("text")) for role, path in layout.fields]
        return F.filter(F.array(*turns), lambda turn: turn["text"].isNotNull())
    role, text = layout.message
    known = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])

    def turn(message: Column) -> Column:
        name = F.coalesce(F.variant_get(message, role, "string"), F.lit(""))
        return F.struct(
            F.coalesce(known[F.lower(name)], name).alias("role"),
            F.coalesce(F.variant_get(message, text, "string"), F.lit("")).alias("text"),
        )

    return F.transform(F.variant_get(record, layout.messages, "array<variant>"), turn)


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (role, text) of JSON records of mixed layouts.

    A record whose fingerprint no layout has, or that is NULL or no JSON, gets
    NULL in both; none is dropped.  Existing columns of these names are
    replaced.
    """
    kept = [c for c in records.columns if c not in ("layout", "turns")]
    parsed = records.select(*kept, F.try_parse_json(record).alias("_parsed"))
    marked = parsed.withColumn("_print", fingerprint(F.col("_parsed")))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for known in layouts:
        # The example's fingerprint is a constant, worked out once in planning.
        fits = F.col("_print") == fingerprint(F.parse_json(F.lit(known.example)))
        layout = F.when(fits, known.name).otherwise(layout)
        turns = F.when(fits, layout_turns(F.col("_parsed"), known)).otherwise(turns)
    return marked.select(*kept, layout.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """Text that holds no marker of the template; ``unescape`` restores it."""
    return F.regexp_replace(text, r"<(\\*+)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*+)(/?turn)", r"<$1$2")


def chat_segments(turns: Column) -> Column:
    """Turns as template text in segments (text, loss); only what the assistant says counts for the loss.

    Roles are percent-encoded, so any role can be read back.
    """

    def segments(turn: Column) -> Column:
        start = F.concat(F.lit("<turn "), F.url_encode(turn["role"]), F.lit(">\n"))
        parts = ((start, F.lit(False)), (escape(turn["text"]), turn["role"] == "assistant"), (F.lit("</turn>\n"), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return F.flatten(F.transform(turns, segments))


def formatted_text(segments: Column) -> Column:
    """The training text of a chat."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What the loss mask covers, as the assistant said it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted chat."""
    parts = F.split(formatted, "</turn>\n")
    # Each turn ends with the closing marker, so the last part is empty.
    whole = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, ">\n", 1)
        return F.struct(
            F.url_decode(F.substr(role, F.lit(7))).alias("role"),
            unescape(F.substr(part, F.length(role) + 3)).alias("text"),
        )

    return F.transform(whole, turn)


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``layout`` and ``segments`` (text, loss) to JSON chat records; NULL where the layout is unknown."""
    found = canonical_turns(records, record)
    return found.withColumn("segments", chat_segments(F.col("turns"))).drop("turns")


def chat_digests(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format chats and describe each by what can be read back from its training text.

    Returns the key, n_turns, turns_sha256 (role, line end, text, line end for
    each turn), loss_chars, loss_sha256, formatted_chars and layout.
    """
    chats = format_chats(records).select(
        key, "layout", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("learned")
    )
    read = chats.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
