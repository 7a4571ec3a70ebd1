"""Extract a web page's main text using a conditional random field over its block tree.

Each node is labelled as boilerplate, article wrapper or content. A node's features determine its
unary potentials, and learned pairwise potentials couple its state to its parent's. Upward and
downward passes of sum-product message passing give each text block's exact marginal probability of
being content.
"""

from shredline.llm.main_text.extraction import (
    extract_main_text,
    fit_content_model,
    starter_labels,
)

__all__ = ["extract_main_text", "fit_content_model", "starter_labels"]
