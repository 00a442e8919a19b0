"""Formatting conversations as training text with a loss mask, and reading such text back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from cohortforge.llm.templates import (
    OutputBuffer,
    TemplateError,
    Writer,
    compile_template,
)
from cohortforge.operators.joins import look_up, join_name_lookup
from cohortforge.operators.numbering import add_row_numbers
from cohortforge.sources.storage import materialize

SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(SPAN_TYPE)})
AUDIT_TYPE = pa.struct(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
AUDITS_PER_BATCH = 10_000


class Escaper:
    r"""Hides control strings reversibly: the first becomes ``\0;``, the next ``\1;``, and a backslash is doubled."""

    def __init__(self, control_strings: Iterable[str]):
        self._codes = {
            text: f"\\{number};" for number, text in enumerate(control_strings)
        }
        if not all(re.fullmatch(r"[^\\0-9;][^\\]*", text) for text in self._codes):
            raise TemplateError(
                "A control string cannot be empty, hold a backslash, or begin with a digit or ';'."
            )
        self._codes["\\"] = "\\\\"
        self._texts = {code: text for text, code in self._codes.items()}
        self._plain = re.compile("|".join(map(re.escape, self._codes)))
        self._coded = re.compile("|".join(map(re.escape, self._texts)))

    def escape(self, text: str) -> str:
        """A text in which no control string occurs."""
        return self._plain.sub(lambda match: self._codes[match[0]], text)

    def unescape(self, text: str) -> str:
        """The text that was escaped."""
        return self._coded.sub(lambda match: self._texts[match[0]], text)


@dataclass(frozen=True)
class ChatFormat:
    """How conversations are written. A faulty template is refused at once, with `TemplateError`.

    Attributes:
        template: Source in the language of `cohortforge.llm.templates`.
        control_strings: The markers that no message may contain unescaped.
        turn_pattern: A regular expression that finds a written turn, with groups ``role`` and ``text``.
        constants: Texts, numbers and flags that the template may name.
    """

    template: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, str | int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.writers()

    def writers(self) -> list[Writer]:
        """The compiled template."""
        return compile_template(
            self.template, self.constants, Escaper(self.control_strings).escape
        )


ROLE_HEADER_FORMAT = ChatFormat(
    template="""
        {%- for message in messages -%}
            {{ fence + " " + message.role + " " + fence + "\\n" }}
            {%- if message.role == "assistant" -%}
                {% generation %}{{ message.text }}{% endgeneration %}
            {%- else -%}
                {{ message.text }}
            {%- endif -%}
            {{ end_of_turn + "\\n" }}
        {%- endfor -%}
        {%- if add_generation_prompt %}{{ fence + " assistant " + fence + "\\n" }}{% endif -%}
    """,
    control_strings=("###", "</turn>"),
    turn_pattern=r"(?s)### (?P<role>.*?) ###\n(?P<text>.*?)</turn>\n",
    constants={
        "fence": "###",
        "end_of_turn": "</turn>",
        "add_generation_prompt": False,
    },
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = ROLE_HEADER_FORMAT,
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``. Runs jobs when called.

    Returns ``conv_id``, ``part``, ``n_parts``, the rendered ``text``, and ``loss_spans``: the
    ``start`` and ``end``, in code points of that text, of what the template marks as generation. A
    conversation is one row, unless it has more than ``turns_per_part`` turns. Then different tasks
    render its parts, and their texts in order are exactly the text of the whole.

    A null role or text is empty, and null ids form one conversation. Turns without a number come
    last, and equal numbers are ordered by role and text; repeated rows are all rendered. Other
    columns are ignored, and an empty table gives an empty one.
    """
    message = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    messages = turns.select(struct("conv_id").alias("key"), message.alias("message"))
    parts = (
        _with_parts(messages, turns_per_part)
        .repartition("key", "part")
        .groupBy("key", "part", "turns")
        .agg(array_sort(collect_list("message")).alias("messages"))
    )
    length = coalesce("turns", size("messages"))
    rendered = _render_messages(
        chat_format, col("messages"), col("part") * turns_per_part, length
    )
    n_parts = coalesce(ceil(col("turns") / turns_per_part), lit(1)).alias("n_parts")
    return parts.select(
        "key.conv_id",
        "part",
        n_parts,
        *(rendered[name].alias(name) for name in RENDERED_TYPE.names),
    )


def audit_formatting(
    formatted: DataFrame, chat_format: ChatFormat = ROLE_HEADER_FORMAT
) -> DataFrame:
    """Read rendered conversations back, and digest what a trainer would see. One row per ``conv_id``.

    ``turns_sha256`` covers the role and the text of each of the ``n_turns``, a line feed after each.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. SHA-256 cannot be
    split, so the parts of a long conversation stream through one task; others are not moved.
    """
    parts = formatted.select(
        col("conv_id").cast("bigint"), "part", "n_parts", "text", "loss_spans"
    )
    whole = parts.where("n_parts = 1")
    ordered = (
        parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    audit = partial(_audit_batches, chat_format)
    schema = from_arrow_type(AUDIT_TYPE)
    return whole.mapInArrow(audit, schema).union(ordered.mapInArrow(audit, schema))


def _with_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each message's ``part``, and the ``turns`` of its conversation if that has several parts."""
    sizes = messages.groupBy("key").agg(count("*").alias("turns"))
    long = materialize(sizes.where(col("turns") > turns_per_part))
    single_part = {"turns": lit(None).cast("bigint"), "part": lit(0).cast("bigint")}
    if long.isEmpty():
        return messages.withColumns(single_part)
    ordered = join_name_lookup(messages, long, "key").select(
        struct("key", "message").alias("order"), "turns"
    )
    numbered = add_row_numbers(ordered, "order", "place").select(
        "order.*", "turns", "place"
    )
    placed = look_up(
        numbered, numbered.groupBy("key").agg(F.min("place").alias("first")), "key"
    )
    cut = placed.selectExpr(
        "key", "message", "turns", f"(place - first) DIV {int(turns_per_part)} AS part"
    )
    return (
        join_name_lookup(messages, long, "key", "left_anti")
        .withColumns(single_part)
        .unionByName(cut)
    )


def _render_messages(
    chat_format: ChatFormat, messages: Column, first: Column, length: Column
) -> Column:
    write_opening, write_turn, write_closing = chat_format.writers()

    def render_part(
        roles: list[str], texts: list[str], before: int, total: int
    ) -> tuple[str, list]:
        output = OutputBuffer()
        if before == 0:
            write_opening({}, output)
        for index, (role, text) in enumerate(zip(roles, texts), before + 1):
            place = {
                "index": index,
                "index0": index - 1,
                "first": index == 1,
                "last": index == total,
                "length": total,
            }
            write_turn({"role": role, "text": text, **place}, output)
        if before + len(roles) == total:
            write_closing({}, output)
        return "".join(output.parts), output.spans

    @arrow_udf(from_arrow_type(RENDERED_TYPE))
    def render(
        roles: pa.Array, texts: pa.Array, before: pa.Array, total: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (roles, texts, before, total))
        return pa.array(list(map(render_part, *columns)), RENDERED_TYPE)

    return render(messages["role"], messages["text"], first, length)


def _audit_batches(
    chat_format: ChatFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    unescape = Escaper(chat_format.control_strings).unescape
    turn_pattern = re.compile(chat_format.turn_pattern)

    def digest(conv_id: int | None, parts: Iterable[dict]) -> tuple:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for turn in turn_pattern.finditer(part["text"]):
                n_turns += 1
                turns.update(
                    f"{unescape(turn['role'])}\n{unescape(turn['text'])}\n".encode()
                )
            for span in part["loss_spans"]:
                learned = unescape(part["text"][span["start"] : span["end"]])
                loss_chars += len(learned)
                loss.update(learned.encode())
        return (
            conv_id,
            n_turns,
            turns.hexdigest(),
            loss_chars,
            loss.hexdigest(),
            formatted_chars,
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    audits = (
        digest(*conversation) for conversation in groupby(rows, itemgetter("conv_id"))
    )
    while some := list(islice(audits, AUDITS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(some, AUDIT_TYPE))
