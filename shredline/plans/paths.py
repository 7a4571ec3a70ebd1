"""Parse JSON paths such as ``root.items[*].id`` and infer a table's grain from them."""

import re
from collections.abc import Iterable
from types import EllipsisType

from shredline.errors import DeclarationError

ROOT = "root"
WILDCARD = ...

# A step is an object key, an array index or WILDCARD, which matches every array element.
Step = str | int | EllipsisType
Steps = tuple[Step, ...]

_SEGMENT = re.compile(r"(?P<key>[^.\[\]]+)(?:\[(?P<index>\*|-?[0-9]+)\])?")


def parse_body_path(path: str | None) -> Steps:
    """Parse a path relative to the response body, such as ``data[-1].id``, into steps."""
    if path is None:
        return ()
    if "][" in path:
        raise DeclarationError(f"path {path!r} leads through an array of arrays")
    steps: list[Step] = []
    for segment in path.split("."):
        match = _SEGMENT.fullmatch(segment)
        if not match:
            raise DeclarationError(f"path {path!r} is not well formed at {segment!r}")
        steps.append(match["key"])
        if match["index"]:
            steps.append(WILDCARD if match["index"] == "*" else int(match["index"]))
    return tuple(steps)


def parse_record_path(path: str) -> Steps:
    """Parse a path relative to a record into steps, dropping the required ``root`` prefix."""
    first, *rest = parse_body_path(path)
    if first != ROOT:
        raise DeclarationError(f"path {path!r} must start with {ROOT!r}")
    return tuple(rest)


def format_path(steps: Steps) -> str:
    """Format steps as a record path starting with ``root``."""
    parts = (
        (
            f".{step}"
            if isinstance(step, str)
            else "[*]" if step is WILDCARD else f"[{step}]"
        )
        for step in steps
    )
    return ROOT + "".join(parts)


def starts_with(steps: Steps, prefix: Steps) -> bool:
    """Return whether the path equals ``prefix`` or is nested under it."""
    return steps[: len(prefix)] == prefix


def through_last_array(steps: Steps) -> Steps:
    """Return the path up to and including its last ``[*]``, or an empty path if it has none."""
    prefix_lengths = [index + 1 for index, step in enumerate(steps) if step is WILDCARD]
    return steps[: max(prefix_lengths, default=0)]


def derive_anchor(paths: Iterable[Steps]) -> Steps:
    """Infer the anchor path, which produces one row per matching object.

    The anchor is the deepest ``[*]`` element in any of the paths. If there is none, it is the
    deepest object that contains all the paths.
    """
    paths = list(paths)
    deepest_element = max(map(through_last_array, paths), key=len)
    if deepest_element:
        return deepest_element
    ancestor_paths = [
        {steps[:index] for index, step in enumerate(steps) if isinstance(step, str)}
        for steps in paths
    ]
    return max(set.intersection(*ancestor_paths), key=len, default=())
