"""Enumerate a backlog's watermark transitions and follow them from each source's stored watermark."""

from pyspark.sql import DataFrame

from shredline.functions.hashing import serialize_key
from shredline.functions.sql_text import literal
from shredline.operators.answers import request_key
from shredline.operators.chains import follow_links
from shredline.operators.frames import RUN_KEYS, aggregate, attach, select, union_all
from shredline.operators.resume.chain_moves import chain_moves
from shredline.operators.resume.offset_moves import offset_moves
from shredline.operators.scans import PageIndex, resume_offset
from shredline.operators.shred import IS_VALID, prepare_for_stage, shred
from shredline.operators.windows import with_preceding_aggregates
from shredline.plans import Endpoint, OffsetPaging
from shredline.sinks.folders import ScratchDir


def possible_moves(
    pages: DataFrame, index: PageIndex, endpoint: Endpoint, scratch: ScratchDir
) -> DataFrame:
    """Return each run's ``origin`` to ``mark`` transitions that yield valid rows with unique keys.

    The origin is a watermark string, or null for a source with no watermark.
    """
    row_keys = union_all(
        select(
            prepare_for_stage(shred(pages, endpoint, model.without_texts()), model),
            "response_id",
            "etl_position",
            row_key=f"concat({literal(model.name)}, {serialize_key(model)})",
            invalid=f"NOT {IS_VALID}",
        )
        for model in endpoint.models
    )
    find_transitions = (
        offset_moves if isinstance(endpoint.paging, OffsetPaging) else chain_moves
    )
    return find_transitions(
        index, *scratch.save_counted(row_keys), endpoint.paging, scratch
    )


def likely_moves(
    transitions: DataFrame, initial_origins: DataFrame, max_origins: int
) -> DataFrame:
    """Return up to ``max_origins`` origins per run, preferring the newest reached by earlier runs.

    ``initial_origins`` holds the ``origin`` of each source before its first run.
    """
    reached_origins = union_all(
        [
            select(transitions, "source_name", origin="mark", since="run_at"),
            initial_origins,
        ]
    )
    first_reached = aggregate(
        reached_origins, ["source_name", "origin"], since="min(struct(since)).since"
    )
    candidates = attach(transitions, first_reached, ["source_name", "origin"]).where(
        "since IS NULL OR since < run_at"
    )
    rank_expr = "row_number() OVER (PARTITION BY run_at, source_name ORDER BY since DESC, origin)"
    return (
        select(candidates, *RUN_KEYS, "origin", _rank=rank_expr)
        .where(f"_rank <= {max_origins}")
        .drop("_rank")
    )


def resume_marks(
    transitions: DataFrame,
    index: PageIndex,
    committed_watermarks: DataFrame,
    endpoint: Endpoint,
    scratch: ScratchDir,
) -> DataFrame:
    """Resolve each run's starting watermark (``mark`` and ``origin``) and new watermark (``moved_to``).

    Args:
        transitions: Candidate watermark transitions for each run.
        index: Page index for the runs.
        committed_watermarks: The committed ``mark`` of each ``source_name`` that has one.
        endpoint: Endpoint the runs belong to.
        scratch: Scratch directory for intermediate results.
    """
    transitions, transition_count = scratch.save_counted(transitions)
    runs = index.pages.select(*RUN_KEYS).distinct()
    origin_expr = "mark"
    if isinstance(endpoint.paging, OffsetPaging):
        origin_expr = f"string({resume_offset('mark', endpoint.paging)})"
    sources = (
        runs.select("source_name")
        .distinct()
        .join(committed_watermarks, "source_name", "left")
    )
    reached_watermarks = union_all(
        [
            transitions.select(*RUN_KEYS, "mark").distinct(),
            select(sources, "source_name", mark=origin_expr),
        ]
    )

    # Link each watermark a source reaches to the first later run with a transition from it.
    events = union_all(
        [
            select(
                reached_watermarks,
                *RUN_KEYS,
                "mark",
                at=request_key("mark"),
                is_arrival="true",
            ),
            select(
                transitions,
                *RUN_KEYS,
                "mark",
                at=request_key("origin"),
                is_arrival="false",
            ),
        ]
    )
    linked_events = with_preceding_aggregates(
        events,
        {"link": ("min", "IF(is_arrival, NULL, struct(run_at, mark))")},
        by=["source_name", "at"],
        order=["run_at", "is_arrival"],
        descending=True,
        scratch=scratch,
        at_most=2 * transition_count + 1,
    )
    nodes = select(
        linked_events.where("is_arrival"),
        "source_name",
        "link",
        node="struct(run_at, mark)",
        is_start="run_at IS NULL",
    )
    applied_transitions = follow_links(
        nodes, ["source_name"], scratch, min(transition_count, index.size) + 1
    )
    applied_transitions = select(
        applied_transitions, "source_name", run_at="node.run_at", moved_to="node.mark"
    )
    run_watermarks = carry_marks(
        runs.join(applied_transitions, list(RUN_KEYS), "left"),
        committed_watermarks,
        scratch,
        index.size,
    )
    return scratch.save(select(run_watermarks, "*", origin=origin_expr))


def carry_marks(
    runs: DataFrame,
    committed_watermarks: DataFrame,
    scratch: ScratchDir,
    max_group_size: int,
) -> DataFrame:
    """Forward-fill ``mark`` from earlier runs' ``moved_to``, falling back to the committed watermark."""
    with_last_transition = with_preceding_aggregates(
        runs,
        {"_last_move": ("max", "IF(moved_to IS NULL, NULL, struct(run_at, moved_to))")},
        by=["source_name"],
        order=["run_at"],
        scratch=scratch,
        at_most=max_group_size,
    )
    joined = with_last_transition.join(
        select(committed_watermarks, "source_name", _stored="mark"),
        "source_name",
        "left",
    )
    return select(joined, *runs.columns, mark="coalesce(_last_move.moved_to, _stored)")
