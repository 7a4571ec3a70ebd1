"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key hash_high position lines rank digest content salt size target taken reads read repeat hub score".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  two\tthree",
    "ÀÉ İstanbul ΣΊΣΥΦΟΣ straße K",
    "àé İstanbul ΣΊΣΥΦΟΣ straße k",
    "no\u00a0break\u2003space \x00 nul \x1c\x85 and 😀 👩\u200d👩\u200d👧 漢字かな",
    "x" * 100_000,
]


def random_text(rng, num_words, vocab_size=5000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng, text, num_edits):
    """Return the text with words randomly replaced, inserted or removed."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def assign_random_ids(texts, seed=0):
    """Return (id, text) pairs with unique ids that are unordered, sparse and may be negative."""
    return list(
        zip(random.Random(seed).sample(range(-(10**12), 10**12), len(texts)), texts)
    )


def table(spark, rows, **columns):
    """Build a DataFrame with three partitions and extra columns that test for name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in columns
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def read_parquet_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(f"{data_dir}/{table_name}.parquet").select(
                    columns
                )
            )
        )
    )
