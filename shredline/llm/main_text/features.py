"""Node features for the content model: markup, text statistics and position relative to the page's prose."""

import numpy as np

from shredline.llm.main_text.blocks import CONTENT_HINT, FURNITURE_HINT, HINTS, Forest
from shredline.llm.main_text.markup import CUE_PATTERN, GROUP

_MAX_CUE_TEXT_LENGTH = 300
_BOILERPLATE_DISCOUNT = 0.1

# Position relative to a reference node: no reference, ancestor, same node, descendant, or before/after
# it, either in the same container or elsewhere.
_NONE, _ABOVE, _SAME, _BELOW, _JUST_BEFORE, _JUST_AFTER, _BEFORE, _AFTER = (
    _RELATIONS
) = range(8)

# A categorical feature as (value per node, cardinality).
Feature = tuple[np.ndarray, int]


def node_features(forest: Forest) -> tuple[np.ndarray, int]:
    """Return each node's feature indices and the total number of features."""
    is_text = forest.group == GROUP["text"]
    node_length = np.fromiter(map(len, forest.text), np.int64)
    subtree_length = forest.sum_below(node_length)
    block_counts = forest.sum_below(is_text)
    root = np.flatnonzero(forest.depth == 0)[forest.pages()]
    boilerplate_depth = forest.count_above(is_boilerplate(forest))
    node_prose = np.ceil(
        (node_length - forest.linked) * _BOILERPLATE_DISCOUNT**boilerplate_depth
    ).astype(np.int64)
    subtree_prose = forest.sum_below(node_prose)
    container = _find_containers(forest, block_counts)
    core = _find_core_element(forest, container, node_prose)
    title = _find_title(forest, core, subtree_prose)
    has_cue = np.array(
        [
            0 < len(text) <= _MAX_CUE_TEXT_LENGTH
            and CUE_PATTERN.search(text.lower()) is not None
            for text in forest.text
        ]
    )
    sibling_count, sibling_share = _similar_sibling_stats(
        forest, block_counts, subtree_length
    )
    first_text = np.minimum.accumulate(
        np.where(is_text, np.arange(len(subtree_length)), len(subtree_length) - 1)[::-1]
    )[::-1]

    group = (forest.group, len(GROUP))
    hint = (forest.hint, len(HINTS))
    prose_share = _bucketize(
        subtree_prose / np.maximum(subtree_prose[root], 1),
        0.02,
        0.1,
        0.3,
        0.6,
        0.9,
        0.999,
    )
    text_share = _bucketize(
        subtree_length / np.maximum(subtree_length[root], 1), 0.5, 0.8, 0.95
    )
    link_density = _bucketize(
        forest.sum_below(forest.linked) / np.maximum(subtree_length, 1),
        0.01,
        0.15,
        0.4,
        0.8,
    )
    length_bucket = _bucketize(
        subtree_length / np.maximum(block_counts, 1), 1, 15, 40, 100, 250
    )
    count_bucket = _bucketize(block_counts, 1, 2, 3, 6)
    to_core = _relation_feature(forest, container, core)
    to_title = _relation_feature(forest, container, title)
    to_article = _relation_feature(
        forest, container, _find_article_container(forest, title, subtree_prose)
    )
    to_landmark = _relation_feature(
        forest, container, _find_content_landmark(forest, subtree_prose)
    )
    first_text_length = _bucketize(
        node_length[first_text]
        * (forest.group[forest.parent[first_text]] != GROUP["heading"]),
        1,
        35,
    )
    templates = [
        (group, hint),
        (group, prose_share),
        (group, to_core),
        (group, to_title),
        (group, to_article),
        (group, link_density),
        (group, length_bucket),
        (group, count_bucket),
        (hint, text_share),
        (hint, to_title),
        (hint, to_core),
        (to_core, to_article, to_title),
        (link_density, count_bucket),
        (group, hint, _bucketize(sibling_share, 0.2, 0.5, 0.8)),
        (group, _bucketize(sibling_count, 2), count_bucket, first_text_length),
        (
            to_core,
            _bucketize((forest.style == forest.style[core]) & (forest.hint > 0), 1),
        ),
        (
            count_bucket,
            _bucketize(
                forest.sum_below(has_cue) / np.maximum(block_counts, 1), 0.01, 0.2, 0.45
            ),
            _bucketize(has_cue[first_text], 1),
        ),
        (count_bucket, _bucketize(forest.sum_below(forest.controls), 1)),
        (group, to_landmark),
        (group, (forest.group[forest.parent], len(GROUP))),
    ]
    columns, num_features = [], 0
    for template in templates:
        values, cardinalities = zip(*template)
        columns.append(num_features + np.ravel_multi_index(values, cardinalities))
        num_features += int(np.prod(cardinalities))
    return np.column_stack(columns), num_features


def is_boilerplate(forest: Forest) -> np.ndarray:
    """Return a mask of the nodes whose tag, class, id or role indicates boilerplate."""
    return (
        (forest.hint == FURNITURE_HINT)
        | (forest.group == GROUP["furniture"])
        | (forest.group == GROUP["form"])
    )


def _bucketize(values: np.ndarray, *bounds: float) -> Feature:
    return np.searchsorted(bounds, values, side="right"), len(bounds) + 1


def _argmax_per_page(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the first top-scoring node of its page, or -1 if no score is positive."""
    roots = np.flatnonzero(forest.depth == 0)
    page = forest.pages()
    max_score = np.maximum.reduceat(scores, roots)[page]
    argmax = np.minimum.reduceat(
        np.where(scores == max_score, np.arange(len(scores)), len(scores)), roots
    )[page]
    return np.where(max_score > 0, argmax, -1)


def _find_containers(forest: Forest, block_counts: np.ndarray) -> np.ndarray:
    """Find each node's nearest ancestor that contains additional text."""
    outermost = np.where(
        block_counts[forest.parent] == block_counts,
        forest.parent,
        np.arange(len(block_counts)),
    )
    while (outermost != (ancestor := outermost[outermost])).any():
        outermost = ancestor
    return forest.parent[outermost]


def _find_core_element(
    forest: Forest, container: np.ndarray, node_prose: np.ndarray
) -> np.ndarray:
    """Find the element that directly contains the most prose. Prose one level deeper is down-weighted."""
    scores = np.bincount(container, node_prose, len(container))
    return _argmax_per_page(
        forest,
        scores
        + 0.4 * np.bincount(container, scores * (forest.depth > 0), len(container)),
    )


def _find_title(
    forest: Forest, core: np.ndarray, subtree_prose: np.ndarray
) -> np.ndarray:
    """Find the top-level heading closest to the start of the core element."""
    return _argmax_per_page(
        forest,
        ((forest.group == GROUP["title"]) & (subtree_prose > 0))
        / (1 + np.abs(np.arange(len(core)) - core)),
    )


def _find_article_container(
    forest: Forest, title: np.ndarray, subtree_prose: np.ndarray
) -> np.ndarray:
    """Find the title's nearest ancestor with at least twice as much prose as the title."""
    is_ancestor = (np.arange(len(title)) < title) & (title < forest.end)
    return _argmax_per_page(
        forest,
        (is_ancestor & (subtree_prose >= 2 * subtree_prose[title]))
        * (forest.depth + 1),
    )


def _find_content_landmark(forest: Forest, subtree_prose: np.ndarray) -> np.ndarray:
    """Find the element with the most prose among those marked up as content, preferring the deepest on ties."""
    is_landmark = np.isin(forest.group, (GROUP["article"], GROUP["main"])) | (
        forest.hint == CONTENT_HINT
    )
    return _argmax_per_page(
        forest, is_landmark * (subtree_prose - 1 / (forest.depth + 2))
    )


def _relation_feature(
    forest: Forest, container: np.ndarray, reference: np.ndarray
) -> Feature:
    node = np.arange(len(reference))
    same_container = container == container[reference]
    cases = {
        _NONE: reference < 0,
        _SAME: node == reference,
        _ABOVE: (node < reference) & (reference < forest.end),
        _BELOW: (reference < node) & (node < forest.end[reference]),
        _JUST_BEFORE: same_container & (node < reference),
        _JUST_AFTER: same_container,
        _BEFORE: node < reference,
    }
    return np.select(list(cases.values()), list(cases), _AFTER), len(_RELATIONS)


def _similar_sibling_stats(
    forest: Forest, block_counts: np.ndarray, subtree_length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-empty siblings with each node's tag and class, and their share of the parent's text."""
    _, sibling_group = np.unique(
        forest.parent << 32 | forest.style << 1 | (forest.depth == 0),
        return_inverse=True,
    )
    return np.bincount(sibling_group, block_counts > 0)[sibling_group], np.bincount(
        sibling_group, subtree_length
    )[sibling_group] / np.maximum(subtree_length[forest.parent], 1)
