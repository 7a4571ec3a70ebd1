"""Column expressions and joins shared by the document operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def select_texts_with_ids(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    return documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        coalesce_empty("text").alias("text"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used in a higher-order array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the DataFrame's columns."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_without_sort(
    wide_df: DataFrame, narrow_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join wide text rows to narrow metadata rows using a shuffle hash join, to avoid sorting the text."""
    return wide_df.join(narrow_df.hint("shuffle_hash"), on, how)


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded``, and deduplicate the rest by id and text.

    All columns are preserved. Rows with a null id pass through.
    """
    remaining = join_without_sort(
        documents, excluded.select("doc_id"), "doc_id", "anti"
    )
    row_num_col = unique_column_name(documents, "repeat")
    numbered = remaining.withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy("doc_id", "text").orderBy("doc_id")),
    )
    return numbered.where((F.col(row_num_col) == 1) | F.col("doc_id").isNull()).to(
        documents.schema
    )
