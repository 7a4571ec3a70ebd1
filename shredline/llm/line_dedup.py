"""Cross-document line deduplication using only built-in Spark functions.

Duplicates are identified without shuffling text. Each line is reduced to a 128-bit hash. The hashes
are range-partitioned and sorted by document and position, so each group of equal hashes starts with
its first occurrences. The result is one run-length encoded bitmap per document, which can be stored
and applied later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shredline.llm.documents import (
    WHITE_SPACE,
    ascii_lower,
    join_without_sort,
    select_texts_with_ids,
    let,
)
from shredline.sinks.folders import ScratchDir

_HASH_COLUMNS = ["hash_high", "hash_low"]

# Maximum number of frequent lines to deduplicate with a broadcast join before the shuffle.
# They are chosen from a sample, which affects load balancing but never the result.
_COMMON_LINES = 20_000
_SAMPLE_FRACTION = 0.02


def compute_keep_bitmaps(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document.

    The deduplication key is the line with whitespace trimmed and A-Z lowercased. Lines whose key has
    at least ``min_length`` code points are kept only in the lowest ``doc_id`` containing that key,
    including any repeats within that document. Shorter lines are always kept. Null or empty text
    counts as one empty line. Rows with a null id are dropped. Rows that share an id produce a single
    bitmap; if their texts differ, a position is kept when it is kept in any of them.

    Returns:
        ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep_runs``: the set bits of the bitmap, as an
        ascending array of ``(start, length)`` with zero-based line positions.
    """
    lines = ScratchDir.until_exit(documents.sparkSession).save(
        _hash_lines(documents, min_length)
    )
    hashed_lines = lines.where("hash_high IS NOT NULL").drop("n_lines")
    short_lines = lines.where("hash_high IS NULL").select("doc_id", "position")
    line_counts = lines.where("position = 0").select("doc_id", "n_lines")
    keep_positions = _first_occurrences(_prune_frequent_lines(hashed_lines)).union(
        short_lines
    )
    positions_by_doc = (
        keep_positions.unionByName(line_counts, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.sort_array(F.collect_set("position")).alias("kept"),
        )
    )
    return positions_by_doc.select(
        "doc_id",
        "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        _runs(F.col("kept")).alias("keep_runs"),
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Join rows with a non-null id to their bitmaps and rebuild ``text`` from the kept lines, newline-separated."""

    def select_kept_lines(lines: Column) -> Column:
        return F.flatten(
            F.transform(
                "keep_runs", lambda run: F.slice(lines, run["start"] + 1, run["length"])
            )
        )

    joined = join_without_sort(select_texts_with_ids(documents), bitmaps, "doc_id")
    return joined.withColumn(
        "text", F.array_join(let(F.split("text", "\n"), select_kept_lines), "\n")
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Explode documents into one narrow row per line. Lines too short to deduplicate get a null hash."""
    split = select_texts_with_ids(documents).select(
        "doc_id", F.split("text", "\n").alias("lines")
    )
    counted = split.withColumn("n_lines", F.size("lines").cast("long"))
    lines = counted.select(
        "doc_id", "n_lines", F.posexplode_outer("lines").alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    keyed = stripped.withColumn(
        "key", F.when(F.char_length("line") >= min_length, ascii_lower(F.col("line")))
    )
    hash_exprs = (
        F.when(F.col("key").isNotNull(), F.xxhash64(F.lit(seed), "key")).alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    return keyed.select(*hash_exprs, "doc_id", "position", "n_lines")


def _prune_frequent_lines(lines: DataFrame) -> DataFrame:
    """Keep very frequent lines only in their first document, to avoid skewing the range partitions."""
    counts = (
        lines.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .count()
        .where("count > 1")
    )
    hot_keys = (
        counts.orderBy(F.desc("count"), *_HASH_COLUMNS)
        .limit(_COMMON_LINES)
        .select(*_HASH_COLUMNS)
    )
    first_docs = (
        lines.join(F.broadcast(hot_keys), _HASH_COLUMNS)
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("doc_id").alias("owner"))
    )
    return (
        lines.join(F.broadcast(first_docs), _HASH_COLUMNS, "left")
        .where("owner IS NULL OR owner = doc_id")
        .drop("owner")
    )


def _first_occurrences(lines: DataFrame) -> DataFrame:
    """Return the line positions in the lowest ``doc_id`` for each hash. Spark skips the rest without buffering."""
    ordered = lines.repartitionByRange(*_HASH_COLUMNS).sortWithinPartitions(
        *_HASH_COLUMNS, "doc_id", "position"
    )
    ranked = ordered.withColumn(
        "rank", F.rank().over(Window.partitionBy(*_HASH_COLUMNS).orderBy("doc_id"))
    )
    return ranked.where("rank = 1").select("doc_id", "position")


def _runs(positions: Column) -> Column:
    """Run-length encode ascending, distinct positions as ``(start, length)`` structs."""
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start + 1).alias("length")
        ),
    )
