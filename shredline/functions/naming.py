"""Convert the CamelCase names used by APIs to the snake_case used in tables."""

import re
import string

# Matches before an uppercase letter that follows a lowercase letter or digit, or that starts a non-initial word.
_WORD_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])|(?<!\A)(?=[A-Z][a-z])"


def snake_case(name: str) -> str:
    """Convert a declared name to snake_case: ``supplierSKUCode`` becomes ``supplier_sku_code``."""
    return re.sub(_WORD_BOUNDARY, "_", name).lower()


def snake_case_sql(text: str) -> str:
    """Build the SQL equivalent of :func:`snake_case`."""
    return f"lower(regexp_replace({text}, r'{_WORD_BOUNDARY}', '_'))"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
