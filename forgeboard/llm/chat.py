"""Format conversations for training using a finite-state machine over roles.

The state is the role of the most recent turn. It determines which segments are emitted and which
contribute to the loss, and its transitions define the allowed next roles. Turns are therefore
rendered row by row, and a conversation of any length is validated in chunks, without its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    isnull,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgeboard.llm.chat_template import ChatTemplate, Role
from forgeboard.llm.corpus import text_or_empty
from forgeboard.runtime.session import distribute_package

# The sections of a formatted conversation, and the sort key for its rows.
OPENING, NUMBERED, UNNUMBERED, CLOSING = range(4)
ORDER = ("section", "turn", "role", "segments")

_PARSED_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
                formatted_chars long, in_order boolean, finished boolean"""


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each turn, and each conversation's opening and closing, as a row of ``segments``.

    A segment has a ``text`` and a ``loss`` flag; sorting by ``ORDER`` and concatenating them gives
    the conversation. The opening row also carries ``in_order`` and ``finished`` from
    ``validate_conversations``: an invalid conversation is flagged, but still formatted in full.

    A null text or role is treated as empty, and undeclared roles are excluded from the loss.
    Unnumbered turns sort last, ties are broken by role and text, and duplicate rows count as
    separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces no rows.
    """
    role = col("role")

    def build_segment(name: str, text: Column) -> Column:
        return _segment(
            text, _is_role(template, role, lambda state: name in state.loss)
        )

    header = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    )
    formatted_turns = _normalise_turns(turns).select(
        "conv_id",
        when(isnull("turn"), UNNUMBERED).otherwise(NUMBERED).alias("section"),
        "turn",
        "role",
        array(
            build_segment("header", header),
            build_segment("content", template.escape(col("text"))),
            build_segment("footer", lit(template.turn_end)),
        ).alias("segments"),
    )
    is_opening = col("section") == OPENING
    marker = when(is_opening, template.begin).otherwise(template.end)
    boundary_rows = (
        validate_conversations(turns, template)
        .withColumn("section", explode(lit([OPENING, CLOSING])))
        .select(
            "conv_id",
            "section",
            array(_segment(marker, lit(False))).alias("segments"),
            *(
                when(is_opening, col(name)).alias(name)
                for name in ("in_order", "finished")
            ),
        )
    )
    return formatted_turns.unionByName(boundary_rows, allowMissingColumns=True)


def validate_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), chunk_turns: int = 4096
) -> DataFrame:
    """Validate each conversation's role sequence against the template's state machine.

    ``n_violations`` counts invalid transitions, ``in_order`` is true if there are none, and
    ``finished`` is true if the last role may end a conversation.
    """

    def flag_violation(from_role: Column, to_role: Column) -> Column:
        allowed = lit(False)
        for name, state in template.roles.items():
            allowed |= (from_role == name) & to_role.isin(*state.followed_by)
        return (from_role.isNotNull() & ~allowed).cast("long")

    role = col("role")
    first_role = col("first.role")
    steps = (
        _normalise_turns(turns)
        .groupBy("conv_id", "turn", "role")
        .count()
        .withColumn("chunk", expr(f"turn div {chunk_turns}"))
        .withColumn("step", struct(isnull("turn"), "turn", "role"))
    )
    prev_role = lag(role).over(Window.partitionBy("conv_id", "chunk").orderBy("step"))
    duplicate_violations = (col("count") - 1) * flag_violation(role, role)
    chunks = (
        steps.withColumn(
            "faults", flag_violation(prev_role, role) + duplicate_violations
        )
        .groupBy("conv_id", "chunk")
        .agg(
            *map(
                expr,
                ["sum(faults) AS faults", "min(step) AS first", "max(step) AS last"],
            )
        )
    )
    prev_chunk_role = lag("last.role").over(
        Window.partitionBy("conv_id").orderBy("first")
    )
    bad_start = prev_chunk_role.isNull() & ~_is_role(
        template, first_role, lambda state: state.may_start
    )
    return (
        chunks.withColumn(
            "entry_faults",
            flag_violation(prev_chunk_role, first_role) + bad_start.cast("long"),
        )
        .groupBy("conv_id")
        .agg(
            expr("sum(faults + entry_faults) AS n_violations"),
            F.max("last").alias("last"),
        )
        .select(
            "conv_id",
            "n_violations",
            expr("n_violations = 0 AS in_order"),
            _is_role(template, col("last.role"), lambda state: state.may_end).alias(
                "finished"
            ),
        )
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations by their markers, and hash their turns and training targets.

    ``turns_sha256`` covers the role, a line feed, the text and a line feed of each turn, and
    ``loss_sha256`` all unescaped text included in the loss. Hashing is order-dependent, so each
    conversation streams through one task; only one batch of turns is in memory at a time.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_PARSED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            {"conv_id": conv_id, **_digest_conversation(conv_rows, template)}
            for conv_id, conv_rows in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    distribute_package(formatted.sparkSession)
    sorted_df = formatted.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return sorted_df.drop("turn", "role").mapInArrow(digest_partition, schema)


def _digest_conversation(rows: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    buffer = ""
    stats = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for row in rows:
        if row["section"] == OPENING:
            stats |= {"in_order": row["in_order"], "finished": row["finished"]}
        for segment in row["segments"]:
            buffer += segment["text"]
            stats["formatted_chars"] += len(segment["text"])
            if segment["loss"]:
                loss_text = template.unescape(segment["text"])
                loss_hash.update(loss_text.encode())
                stats["loss_chars"] += len(loss_text)
        turns, buffer = template.parse(buffer)
        stats["n_turns"] += len(turns)
        for role, text in turns:
            turns_hash.update(f"{role}\n{text}\n".encode())
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _normalise_turns(turns: DataFrame) -> DataFrame:
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    return turns.select("conv_id", "turn", role, text)


def _is_role(
    template: ChatTemplate, role: Column, predicate: Callable[[Role], bool]
) -> Column:
    return role.isin(
        [name for name, state in template.roles.items() if predicate(state)]
    )


def _segment(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.alias("loss"))
