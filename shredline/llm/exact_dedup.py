"""Skew-tolerant exact deduplication of documents.

Duplicates are aggregated in three stages: within each partition, within each (digest, salt) group,
and across the per-salt representatives of a digest. The digest only co-locates texts; every stage
compares the full text, so a hash collision cannot merge different documents. Texts are shuffled
once, and a second time only if their digest has representatives under multiple salts.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shredline.llm.batches import Batches, split_batches
from shredline.llm.documents import (
    ascii_lower,
    join_without_sort,
    select_texts_with_ids,
    exclude_documents,
)
from shredline.operators.frames import aggregate, attach
from shredline.sinks.folders import ScratchDir

_LOCAL_BATCH_BYTES = 8 << 20
_LOCAL_GROUPS_SCHEMA = (
    "digest string, content string, local_winner long, members array<long>"
)


def sha256(content: Column) -> Column:
    """Return the SHA-256 of a string's UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 64,
) -> DataFrame:
    """Group documents with identical normalised text, marking the highest ``doc_id`` in each group as kept.

    Null and empty text are treated as equal. Rows with a null id are dropped. Every occurrence of a
    duplicate row is returned and counted in its group. Different texts that share an id are
    evaluated independently.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        normalise: Normalisation applied before comparison. Defaults to ASCII lowercasing.
        digest: Hash function that returns the same string for equal content.
        salts: Number of salt values used to spread duplicates of one text across tasks.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.
    """
    normalised = select_texts_with_ids(documents).select(
        "doc_id", normalise(F.col("text")).alias("content")
    )
    hashed = normalised.withColumn("digest", digest(F.col("content")))
    # Sort so that duplicates land in the same batch and task retries produce the same groups.
    local_groups = hashed.sortWithinPartitions("digest", "doc_id").mapInArrow(
        _combine_locally, _LOCAL_GROUPS_SCHEMA
    )
    salted = _merge_salted_groups(
        local_groups, _find_cross_salt_groups(hashed, salts), salts
    )
    groups = _combine_salt_winners(
        ScratchDir.until_exit(documents.sparkSession).save(salted)
    )
    members = groups.select(
        F.explode("members").alias("doc_id"), "keep_id", "group_size", "digest"
    )
    return members.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per normalised text, preserving all columns. Rows with a null id pass through.

    If an id has several different texts and any of them is kept, all are kept, so no text is lost.
    """
    keep_flags = aggregate(
        exact_duplicates(documents), ["doc_id"], kept="bool_or(kept)"
    )
    return exclude_documents(documents, keep_flags.where("NOT kept"))


def _salt(id_col: str, salts: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(salts))


def _combine_locally(batches: Batches) -> Batches:
    """Pre-aggregate each batch to one row per distinct content, collecting its document ids."""
    for batch in split_batches(batches, "content", _LOCAL_BATCH_BYTES):
        grouped = pa.table(batch).group_by(["digest", "content"], use_threads=False)
        groups = grouped.aggregate([("doc_id", "max"), ("doc_id", "list")])
        yield from groups.rename_columns(
            {"doc_id_max": "local_winner", "doc_id_list": "members"}
        ).to_batches()


def _find_cross_salt_groups(hashed: DataFrame, salts: int) -> DataFrame:
    """Find salted groups whose digest also occurs under another salt, without shuffling any text."""
    salts_by_digest = hashed.groupBy("digest").agg(
        F.collect_set(_salt("doc_id", salts)).alias("salts")
    )
    return salts_by_digest.where("size(salts) > 1").selectExpr(
        "digest", "explode(salts) AS salt", "true AS contested"
    )


def _merge_salted_groups(
    local_groups: DataFrame, cross_salt_groups: DataFrame, salts: int
) -> DataFrame:
    """Assign each local group its per-salt representative. Only cross-salt representatives retain ``content``."""
    with_salt = local_groups.withColumn("salt", _salt("local_winner", salts))
    salted = join_without_sort(with_salt, cross_salt_groups, ["digest", "salt"], "left")
    window = Window.partitionBy("digest", "salt", "content")
    merged = salted.withColumns(
        {
            "salt_winner": F.max("local_winner").over(window),
            "salt_size": F.sum(F.size("members")).over(window),
        }
    )
    needs_final_merge = F.col("contested") & (
        F.col("local_winner") == F.col("salt_winner")
    )
    content = F.when(needs_final_merge, F.col("content")).alias("content")
    return merged.select("digest", "members", "salt_winner", "salt_size", content)


def _combine_salt_winners(salted: DataFrame) -> DataFrame:
    """Assign each local group its final representative and total group size across all salts."""
    representatives = (
        salted.where("content IS NOT NULL")
        .drop("members")
        .repartition("digest")
        .distinct()
    )
    window = Window.partitionBy("digest", "content")
    global_groups = representatives.select(
        "digest",
        "salt_winner",
        F.max("salt_winner").over(window).alias("keep_id"),
        F.sum("salt_size").over(window).alias("group_size"),
    )
    return attach(
        salted.drop("content"), global_groups, ["digest", "salt_winner"], "left"
    ).withColumns(
        {
            "keep_id": F.coalesce("keep_id", "salt_winner"),
            "group_size": F.coalesce("group_size", "salt_size"),
        }
    )
