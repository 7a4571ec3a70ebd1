"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredline.llm.bpe import Tokenizer, read_ranks
from shredline.llm.chat import format_conversations
from shredline.llm.exact_dedup import exact_duplicates
from shredline.llm.jaccard_join import find_near_duplicate_groups
from shredline.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from shredline.llm.main_text import extract_main_text, fit_content_model, starter_labels
from shredline.llm.mixing import Mix, cyclic_weights, document_sizes, mix_sources
from shredline.llm.subwords import SubwordModel
from shredline.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from shredline.llm.warc import (
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from shredline.sinks.folders import ScratchDir

SOURCE_WEIGHTS = (5, 2, 1)

# Hold out 20% of the documents for evaluation. Their labels are never used in training.
HOLDOUT_FILTER = "crc32(CAST(doc_id AS string)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document, and report each document's line counts and output checksum."""
    documents = read_table(spark, data_dir, "documents")
    deduplicated = apply_bitmaps(documents, compute_keep_bitmaps(documents))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exact duplicate is kept for each document, ignoring ASCII case."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).withColumnRenamed(
        "digest", "text_sha256"
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, skipping those that are a prefix of a longer one."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def build_default_mix(documents: DataFrame) -> Mix:
    """Build a mix the size of the corpus, cycling through source weights of 5, 2 and 1."""
    sizes = document_sizes(documents)
    return mix_sources(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix takes from each document."""
    return build_default_mix(read_table(spark, data_dir, "documents")).usage()


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report its token count and checksums of both results."""
    tokenized = Tokenizer(spark, read_ranks()).round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train a toxicity classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({HOLDOUT_FILTER})")
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag whether it is in the holdout set."""
    score = toxicity_score(train_toxicity_model(spark, data_dir)).alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", F.expr(HOLDOUT_FILTER).alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archive packages, read them back, and report each page's record metadata."""
    with ScratchDir(spark, "archives") as archive_dir:
        packages = write_packages(
            read_table(spark, data_dir, "pages"), archive_dir.path
        )
        records = ScratchDir.until_exit(spark).save(
            read_records(read_index(packages)).drop("payload")
        )
    return resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads, notices and comments."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    articles = extract_main_text(pages, fit_content_model(starter_labels(pages)))
    return articles.withColumn("n_chars", F.char_length("text").cast("long"))
