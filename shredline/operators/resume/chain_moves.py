"""Determine which start pages yield a valid link-based scan, for all pages at once.

The filled pages of a run form a forest: a page's parent is the page it links to, and a root is a
page where a scan ends successfully. A scan returns its start page and that page's ancestors. An
Euler tour records when each page is entered and exited, which reduces ancestor checks to interval
containment. Running aggregates can then evaluate every start page without a traversal from each.
"""

from pyspark.sql import DataFrame

from shredline.functions.sql_text import literal
from shredline.operators.chains import follow_links
from shredline.operators.frames import RUN_KEYS, aggregate, attach, select, union_all
from shredline.operators.scans import PageIndex, chain_high_water
from shredline.operators.windows import with_preceding_aggregates
from shredline.plans import ChainPaging
from shredline.sinks.folders import ScratchDir

# Virtual parent of all roots in a run. Page nodes are identified by response ID.
_ROOT_NODE = "'top'"


def chain_moves(
    index: PageIndex,
    row_keys: DataFrame,
    row_count: int,
    paging: ChainPaging,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each run's possible watermark transitions, from ``origin`` to ``mark``.

    Args:
        index: Page index for the runs.
        row_keys: The ``response_id``, ``row_key`` and ``invalid`` flag of each model row.
        row_count: Number of rows in ``row_keys``.
        paging: Pagination config that defines how pages are linked and scans resume.
        scratch: Scratch directory used to materialize the Euler tour.
    """
    max_tour_size = 2 * index.size + 1
    linked_pages = _with_link_targets(index.pages, paging)
    forest = linked_pages.where(
        f"state = 'filled' AND (parent != {_ROOT_NODE} OR mark IS NOT NULL)"
    )
    nodes = _build_euler_tour_nodes(
        forest.select(*RUN_KEYS, "response_id", "request", "parent", "mark"),
        scratch,
        max_tour_size,
    )
    tour = follow_links(nodes, RUN_KEYS, scratch, max_tour_size).where(
        "response_id IS NOT NULL"
    )
    tour = scratch.save(
        tour.select(*RUN_KEYS, "step", "response_id", "request", "mark", "enters")
    )

    invalid_pages = select(
        _find_invalid_pages(tour, row_keys, row_count, scratch), "*", spoiled="true"
    )
    annotated_tour = with_preceding_aggregates(
        tour.join(invalid_pages, "response_id", "left"),
        {
            "spoiled_above": ("sum", "IF(spoiled, IF(enters, 1, -1), 0)"),
            "root": ("max", "IF(mark IS NULL, NULL, struct(step, mark))"),
        },
        by=RUN_KEYS,
        order=["step"],
        scratch=scratch,
        at_most=max_tour_size,
    )
    valid_pages = annotated_tour.where(
        "enters AND spoiled IS NULL AND coalesce(spoiled_above, 0) = 0"
    )
    start_pages = select(
        valid_pages, *RUN_KEYS, "request", mark="coalesce(mark, root.mark)"
    )

    initial_transitions = start_pages.where(
        f"request <=> {literal(paging.first)}"
    ).drop("request")
    if paging.resume == "skip":
        next_pages = select(start_pages, *RUN_KEYS, link="request", onward_mark="mark")
        skipped_pages = attach(
            linked_pages.where("link IS NOT NULL"),
            next_pages,
            [*RUN_KEYS, "link"],
            "left",
        )
        start_pages = select(
            skipped_pages, *RUN_KEYS, "request", mark="coalesce(onward_mark, mark)"
        )
    resume_transitions = start_pages.where("request IS NOT NULL AND mark IS NOT NULL")
    return union_all(
        [resume_transitions.withColumnRenamed("request", "origin"), initial_transitions]
    )


def _with_link_targets(pages: DataFrame, paging: ChainPaging) -> DataFrame:
    """Add each page's ``parent`` (the filled page it links to), or the ``mark`` of a scan ending there."""
    linkable_pages = pages.where("request IS NOT NULL")
    targets = select(
        linkable_pages,
        *RUN_KEYS,
        link="request",
        target_id="response_id",
        target_state="state",
    )
    high_water_expr = chain_high_water(
        "coalesce(link, request)", "link IS NULL", paging
    )
    return select(
        attach(pages.drop("mark"), targets, [*RUN_KEYS, "link"], "left"),
        "*",
        parent=f"IF(target_state = 'filled', string(target_id), {_ROOT_NODE})",
        mark=f"IF(coalesce(target_state, 'blank') = 'blank', {high_water_expr}, NULL)",
    )


def _build_euler_tour_nodes(
    forest: DataFrame, scratch: ScratchDir, max_group_size: int
) -> DataFrame:
    """Link each page's enter and exit events. Pages with no path to a root are unreachable.

    An enter event links to the child with the highest response ID, and an exit event links to the
    next lower sibling. When no children remain, the tour exits the parent.
    """
    events = select(forest, "*", enters="explode(array(true, false))")
    events = select(events, "*", family="IF(enters, string(response_id), parent)").drop(
        "parent"
    )
    root_events = select(
        forest.select(*RUN_KEYS).distinct(), "*", enters="true", family=_ROOT_NODE
    )
    ordered_events = with_preceding_aggregates(
        union_all([events, root_events]),
        {"next_child": ("max", "response_id")},
        by=[*RUN_KEYS, "family"],
        order=["enters", "response_id"],
        scratch=scratch,
        at_most=max_group_size,
    )
    return select(
        ordered_events,
        *RUN_KEYS,
        "response_id",
        "request",
        "mark",
        "enters",
        node="IF(enters, 'enter ' || family, 'leave ' || response_id)",
        link="coalesce('enter ' || next_child, 'leave ' || family)",
        is_start="response_id IS NULL",
    )


def _find_invalid_pages(
    tour: DataFrame, row_keys: DataFrame, row_count: int, scratch: ScratchDir
) -> DataFrame:
    """Find pages with an invalid row, or with a key duplicated in the same page or an ancestor."""
    intervals = aggregate(
        tour, [*RUN_KEYS, "response_id"], entered_at="min(step)", left_at="max(step)"
    )
    rows = with_preceding_aggregates(
        row_keys.join(intervals, "response_id"),
        {"open_until": ("max", "left_at")},
        by=[*RUN_KEYS, "row_key"],
        order=["entered_at"],
        scratch=scratch,
        at_most=row_count,
    )
    return (
        rows.where("invalid OR open_until > entered_at")
        .select("response_id")
        .distinct()
    )
