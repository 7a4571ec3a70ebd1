"""Compute the resume point of each run in a backlog without processing the runs sequentially.

A run starts from the high-water mark left by the source's earlier runs, and advances it only if
the data it delivers from that point is accepted. Although this looks sequential, a run's result
for any given starting mark depends only on that run. All *moves* (a run's transitions from one
mark to another) are therefore enumerated in parallel, at most one per page or record. The moves
that actually occur form one chain per source, starting at the stored mark.
"""

from shredline.operators.resume.marks import (
    carry_marks,
    likely_moves,
    possible_moves,
    resume_marks,
)

__all__ = ["carry_marks", "likely_moves", "possible_moves", "resume_marks"]
