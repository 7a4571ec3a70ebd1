"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the output of the previous stage, and the directory containing
the corpus tables. Every stage except the last preserves its input columns.

Null text is treated as empty. Rows with a null ``doc_id`` pass the filters, but the mixing stage
cannot reference them and drops them, along with documents that contain no words. Duplicate rows
count as one document from the second stage on, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shredline.llm.bpe import Tokenizer, read_ranks
from shredline.llm.exact_dedup import drop_exact_duplicates
from shredline.llm.jaccard_join import drop_near_duplicates
from shredline.llm.jobs import read_table, build_default_mix, train_toxicity_model
from shredline.llm.toxicity import drop_toxic
from shredline.sinks.folders import ScratchDir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus's labelled documents."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; each document appears zero to three times."""
    return build_default_mix(docs).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``n_tokens``, ``ids`` and the SHA-256 of the decoded text for each row."""
    tokenized_df = Tokenizer(spark, read_ranks()).round_trip(
        docs.select("doc_id", "source", "text")
    )
    return tokenized_df.selectExpr(
        "doc_id",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(text, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each result is written to shared storage and read back."""
    scratch = ScratchDir.until_exit(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name)
    return docs
