"""Convert logged conversations into training text.

Chat services log the whole conversation after every turn, so most logged conversations are
prefixes of a longer one. Rolling hashes over the turns detect these snapshots: a snapshot's full
hash matches a prefix hash of its continuation. An anti-join keeps the maximal conversations, and
only those are rendered.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
``turn`` with nulls last, breaking ties by role and text; only the relative order matters. Null
text defaults to the empty string, a null role defaults to ``unknown``, and duplicate rows count as
one turn. Rows with a null ``conv_id`` are dropped. Other columns are ignored.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shredline.operators.frames import aggregate, attach, select
from shredline.operators.windows import split_by_group_size, with_preceding_aggregates
from shredline.sinks.folders import ScratchDir

_HASH_COLUMNS = ["high", "low"]
_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a turn, defaulting to ChatML. Text is never escaped.

    Attributes:
        trained_roles: Roles whose text, including the end delimiter, is a training target.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_row: int = 4096
) -> DataFrame:
    """Render conversations that are not a prefix of another, keeping the lowest ``conv_id`` among duplicates.

    Text is shuffled once, by conversation; numbering, hashing and rendering all reuse that shuffle.
    Conversations with more than ``turns_per_row`` turns take a more expensive, splittable path and
    span multiple output rows, which bounds both task size and row size.

    Returns:
        ``conv_id``; the zero-based ``part``; the row's ``n_turns`` and ``text``; ``trained_spans``,
        the ``(start, end)`` code point offsets of the trained roles' text; and ``n_copies``, the
        number of times the full conversation was logged.
    """
    scratch = ScratchDir.until_exit(turns.sparkSession)
    render = partial(_render, template=template, turns_per_row=turns_per_row)
    split = split_by_group_size(
        _fill_turn_defaults(turns), ["conv_id"], turns_per_row, scratch
    )
    small_df = _deduplicate_and_number_turns(
        split.small.repartition("conv_id"), turns_per_row, scratch
    )
    hashes = _rolling_hashes(small_df, turns_per_row, scratch)
    if split.large is None:
        return render(small_df.join(_maximal_conversations(hashes), "conv_id"))

    large_df = scratch.save(
        _deduplicate_and_number_turns(split.large, split.largest, scratch)
    )
    maximal = _maximal_conversations(
        hashes.unionByName(_rolling_hashes(large_df, split.largest, scratch))
    )
    return render(small_df.join(maximal, "conv_id")).unionByName(
        render(attach(large_df, maximal, ["conv_id"]))
    )


def _fill_turn_defaults(turns: DataFrame) -> DataFrame:
    return select(
        turns.where("conv_id IS NOT NULL"),
        "conv_id",
        "turn",
        unnumbered="turn IS NULL",
        role="coalesce(role, 'unknown')",
        text="coalesce(text, '')",
    )


def _deduplicate_and_number_turns(
    turns: DataFrame, max_turns: int, scratch: ScratchDir
) -> DataFrame:
    """Deduplicate turns and assign a zero-based ``position``. Both steps use the same sort order."""
    dedup_window = Window.partitionBy("conv_id", *_SORT_COLUMNS).orderBy("conv_id")
    deduplicated = turns.withColumn("copy", F.row_number().over(dedup_window)).where(
        "copy = 1"
    )
    counted = with_preceding_aggregates(
        deduplicated,
        {"earlier": ("sum", "1")},
        by=["conv_id"],
        order=_SORT_COLUMNS,
        scratch=scratch,
        at_most=max_turns,
    )
    return select(counted, "conv_id", "role", "text", position="coalesce(earlier, 0)")


def _rolling_hashes(turns: DataFrame, max_turns: int, scratch: ScratchDir) -> DataFrame:
    """Return each turn's hash and the prefix hash of the preceding turns, without the text.

    A sequence's hash is the XOR of the 128-bit hashes of its turns, each hashed with its position.
    It can be computed incrementally, and combined across slices of a very long conversation.
    """
    hash_exprs = {
        name: f"xxhash64({seed}, position, role, text)"
        for seed, name in enumerate(_HASH_COLUMNS)
    }
    hashed = select(turns, "conv_id", "position", **hash_exprs)
    prefix_aggs = {f"prefix_{name}": ("bit_xor", name) for name in _HASH_COLUMNS}
    return with_preceding_aggregates(
        hashed,
        prefix_aggs,
        by=["conv_id"],
        order=["position"],
        scratch=scratch,
        at_most=max_turns,
    )


def _maximal_conversations(hashes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for distinct conversations whose hash matches no proper prefix hash."""
    proper_prefixes = select(
        hashes.where("position > 0"),
        **{name: f"prefix_{name}" for name in _HASH_COLUMNS},
    )
    full_hashes = aggregate(
        hashes, ["conv_id"], **{name: f"bit_xor({name})" for name in _HASH_COLUMNS}
    )
    deduplicated = aggregate(
        full_hashes, _HASH_COLUMNS, conv_id="min(conv_id)", n_copies="count(*)"
    )
    return deduplicated.join(proper_prefixes.distinct(), _HASH_COLUMNS, "anti").drop(
        *_HASH_COLUMNS
    )


def _render(turns: DataFrame, template: ChatTemplate, turns_per_row: int) -> DataFrame:
    turn_body = F.concat("text", F.lit(template.after_text))
    rendered = turns.withColumns(
        {
            "part": F.expr(f"position div {turns_per_row}"),
            "rendered": F.concat(
                F.lit(template.before_role),
                "role",
                F.lit(template.after_role),
                turn_body,
            ),
            "trained_length": F.when(
                F.col("role").isin(*template.trained_roles), F.char_length(turn_body)
            ),
        }
    )
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered.withColumn(
        "end", F.sum(F.char_length("rendered")).over(running_window)
    )
    span = F.struct((F.col("end") - F.col("trained_length")).alias("start"), "end")
    return with_offsets.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "rendered")))["rendered"],
            "",
        ).alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("trained_length").isNotNull(), span))
        ).alias("trained_spans"),
        F.max("n_copies").alias("n_copies"),
    )
