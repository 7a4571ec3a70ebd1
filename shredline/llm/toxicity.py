"""Train a toxicity classifier on labelled documents and score a corpus without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredline.llm.documents import select_texts_with_ids
from shredline.llm.subwords import PADDING, Bags, SubwordModel, build_bags, train
from shredline.operators.frames import aggregate, union_all
from shredline.sinks.folders import ScratchDir

THRESHOLD = 0.5

_EMBEDDING_ROWS = 1 << 22


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = 3_000,
    max_clean: int = 8_000,
    max_bytes: int = 40_000_000,
    seed: int = 0,
) -> SubwordModel:
    """Train a classifier on a bounded, stratified random sample of the labelled documents.

    The sample is reweighted to match the original class distribution and is independent of row
    order. An empty text is always included as a clean example, so a model trained without any
    toxic documents rejects nothing.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored. If a
            document has multiple labels, the maximum is used.
        max_toxic: Maximum number of toxic documents to sample.
        max_clean: Maximum number of clean documents to sample.
        max_bytes: Maximum total size of the training text. The longest texts are dropped to fit.
        seed: Random seed for sampling and weight initialization.
    """
    doc_labels = aggregate(
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)"),
        ["doc_id"],
        toxic="int(max(toxic))",
    )
    with ScratchDir(documents.sparkSession) as scratch:
        doc_labels, counts = scratch.save_measured(
            doc_labels, clean="count_if(toxic = 0)", toxic="count_if(toxic = 1)"
        )
        sort_key = F.xxhash64(F.lit(seed), "doc_id")
        limits = enumerate((max_clean, max_toxic))
        sampled_ids = union_all(
            doc_labels.where(F.col("toxic") == label).orderBy(sort_key).limit(n)
            for label, n in limits
        )
        examples = (
            select_texts_with_ids(documents)
            .join(F.broadcast(sampled_ids), "doc_id")
            .distinct()
        )
        sample = _select_shortest_texts(
            scratch.save(examples.withColumn("bytes", F.octet_length("text"))),
            max_bytes,
        )
        bags, targets = _build_training_examples(sample)

    pa.default_memory_pool().release_unused()
    class_weights = np.array([counts["clean"] + 1, counts["toxic"]]) / np.maximum(
        np.bincount(targets, minlength=2), 1
    )
    sample_weights = class_weights[targets]
    return train(
        bags,
        targets,
        sample_weights / sample_weights.mean(),
        _EMBEDDING_ROWS,
        seed=seed,
    )


def toxicity_score(model: SubwordModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is toxic. Nulls are scored as empty strings."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return toxicity(F.make_valid_utf8(text))


def drop_toxic(
    documents: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring below ``threshold``, with all columns. Rows are scored independently, regardless of id."""
    return documents.where(toxicity_score(model) < threshold)


def _select_shortest_texts(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Select the shortest texts of a bounded sample that together fit in ``max_bytes``, without truncation."""
    lengths = np.sort(
        sample.select("bytes").toArrow()["bytes"].to_numpy().astype(np.int64)
    )
    over_budget = lengths[np.cumsum(lengths) > max_bytes]
    return (
        sample.where(F.col("bytes") < int(over_budget[0]))
        if len(over_budget)
        else sample
    )


def _build_training_examples(sample: DataFrame) -> tuple[Bags, np.ndarray]:
    """Collect a bounded sample in deterministic order, prepend an empty text, and return the bags and labels."""
    table = (
        sample.withColumn("text", F.make_valid_utf8("text"))
        .orderBy("doc_id", F.xxhash64("text"))
        .toArrow()
    )
    texts = pa.chunked_array(
        [pa.array([""], table["text"].type), *table["text"].chunks]
    )
    return build_bags(texts, _EMBEDDING_ROWS, PADDING), np.append(
        0, table["toxic"].to_numpy()
    ).astype(np.int64)
