"""Deduplicate chat logs and render them as training text.

A service that logs every request records each conversation repeatedly, one exchange longer each time.
Rolling hashes of the turns identify conversations that are a prefix of a longer one, and an anti-join keeps
only the maximal ones. Deduplication shuffles only hashes; the remaining conversations are then rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.llm.frames import join_staged, stage, text_or_empty
from tillcast.llm.spans import let, running
from tillcast.operators.ordering import with_preceding

# Tie-break order for turns with the same number; unlisted roles sort first.
ROLES = ["system", "user", "assistant"]
UNKNOWN_ROLE = "unknown"

_HASH_FIELDS = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn's role and text, and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _prepare_turns(log: DataFrame) -> DataFrame:
    """Select ``role``, ``text`` and the turn key ``entry``. The key is a struct, so joins on it are null-safe."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE))
    digest = F.unhex(
        F.sha2(
            F.concat(F.length(role).cast("string"), F.lit(":"), role, text_or_empty()),
            256,
        )
    )
    turn_key = F.struct(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        F.array_position(F.lit(ROLES), role).alias("role_rank"),
        digest.alias("digest"),
    )
    return log.select(
        turn_key.alias("entry"), role.alias("role"), text_or_empty().alias("text")
    )


def _with_rolling_hashes(turns: DataFrame) -> DataFrame:
    """Compute each distinct turn's ``position``, prefix hash (``before``) and conversation hash (``whole``)."""
    turn_keys, _ = stage(
        turns.select(
            F.struct("entry.conv_id").alias("conversation"), "entry"
        ).distinct()
    )
    max_turns = (
        turn_keys.groupBy("conversation").count().agg(F.max("count")).first()[0] or 0
    )

    def with_window_sums(df: DataFrame, **aggregates: dict[str, Column]) -> DataFrame:
        return with_preceding(
            df, ["conversation"], ["entry"], largest_group=max_turns, **aggregates
        )

    terms = {
        half: F.xxhash64(F.lit(half), "position", "entry.digest").cast("decimal(20,0)")
        for half in _HASH_FIELDS
    }
    hashed = with_window_sums(
        with_window_sums(turn_keys, sums={"position": F.lit(1)}),
        sums={f"before_{half}": term for half, term in terms.items()},
        totals={f"whole_{half}": term for half, term in terms.items()},
    )
    hash_columns = [
        F.struct(
            *(
                F.col(f"{name}_{half}").cast("decimal(38,0)").alias(half)
                for half in _HASH_FIELDS
            )
        ).alias(name)
        for name in ("before", "whole")
    ]
    return stage(hashed.select("conversation", "entry", "position", *hash_columns))[0]


def get_maximal_conversation_turns(log: DataFrame) -> DataFrame:
    """Return the turns of the distinct conversations that are not a prefix of a longer one.

    Returns ``conv_id``, ``n_copies`` (number of identical conversations), zero-based ``position``, ``role``
    and ``text``, with one row per matching log row. See ``format_chats`` for null and duplicate handling.
    """
    turns = _prepare_turns(log)
    hashed = _with_rolling_hashes(turns)
    first_turns_by_hash = hashed.where("position = 0").groupBy("whole")
    deduped = first_turns_by_hash.agg(
        F.min("entry.conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    prefixes = (
        hashed.where("position > 0").select(F.col("before").alias("whole")).distinct()
    )
    maximal = deduped.join(prefixes, "whole", "left_anti").selectExpr(
        "struct(conv_id) AS conversation", "n_copies"
    )
    keys = join_staged(hashed, maximal, ["conversation"], "inner").select(
        "entry", "n_copies", "position"
    )
    return join_staged(turns, keys, ["entry"], "inner").select(
        "entry.conv_id", "n_copies", "position", "role", "text"
    )


def _render_turns(turns: Column, template: ChatTemplate) -> dict[str, Column]:
    def get_trained_span(turn: Column, end: Column) -> Column:
        start = end - F.length(turn["text"]) - len(template.after_text)
        return F.when(
            turn["role"] == template.trained_role,
            F.struct(start.alias("start"), end.alias("end")),
        )

    def render_turn(turn: Column) -> Column:
        before_role = F.lit(template.before_role)
        before_text = F.lit(template.before_text)
        return F.concat(
            before_role,
            turn["role"],
            before_text,
            turn["text"],
            F.lit(template.after_text),
        )

    end_offsets = running(
        F.transform(turns, lambda turn: F.length(render_turn(turn))), F.try_add
    )
    return {
        "n_turns": F.size(turns),
        "text": F.array_join(F.transform(turns, render_turn), ""),
        "trained_spans": let(
            end_offsets,
            lambda ends: F.array_compact(F.zip_with(turns, ends, get_trained_span)),
        ),
    }


def format_chats(
    log: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 1000
) -> DataFrame:
    """Render the maximal conversations in a log with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Returns ``conv_id``, ``n_copies``, ``part``, ``n_turns``, ``text`` and ``trained_spans``, the loss mask
    covering the trained role's texts and their closing delimiters. Conversations longer than
    ``turns_per_part`` are split into parts, which bounds row size without dropping turns.

    Conversations are deduplicated on their ordered roles and full texts, keeping the smallest id. Duplicate
    rows count once. Ties on turn number are broken by role and then by hash, and null turn numbers sort
    last. Null text is treated as empty, a null role becomes ``unknown``, and rows with a null id form one
    conversation. Other columns are ignored, and an empty log returns no rows.
    """
    if turns_per_part < 1:
        raise SettingsError("A part must hold at least one turn.")
    part = F.floor(F.col("position") / turns_per_part).alias("part")
    turns = F.sort_array(F.collect_set(F.struct("position", "role", "text"))).alias(
        "turns"
    )
    parts = (
        get_maximal_conversation_turns(log)
        .groupBy("conv_id", "n_copies", part)
        .agg(turns)
    )
    return parts.withColumns(_render_turns(F.col("turns"), template)).drop("turns")
