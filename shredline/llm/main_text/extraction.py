"""Train the content model on a DataFrame of labelled pages and use it to extract main text from HTML."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredline.errors import ShredlineError
from shredline.llm.batches import Batches, split_batches
from shredline.llm.documents import coalesce_empty
from shredline.llm.main_text.blocks import parse_pages
from shredline.llm.main_text.features import is_boilerplate
from shredline.llm.main_text.layouts import compose_page
from shredline.llm.main_text.markup import GROUP
from shredline.llm.main_text.tree_model import ContentModel, train

_LABELLED_SCHEMA = "html string, text string"
_MAX_EXAMPLE_LENGTH = 100_000


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, without a shuffle.

    Blocks with a content probability above 0.5 are joined with newlines in document order; a
    ``<br>`` ends a block. The text is empty if the HTML is null or the page has no content. Rows are
    processed independently. Other columns pass through, but an existing ``text`` column is replaced.
    """
    sanitized = pages.drop("text").withColumn("html", F.make_valid_utf8("html"))
    schema = (
        sanitized.drop("html").withColumn("text", F.lit(None).cast("string")).schema
    )
    return sanitized.mapInArrow(partial(_extract_batches, model=model), schema)


def fit_content_model(
    labelled: DataFrame,
    max_pages: int = 1500,
    max_page_bytes: int = _MAX_EXAMPLE_LENGTH,
) -> ContentModel:
    """Train a content model on rows of ``html`` and main ``text`` (one block per line).

    Training uses a random sample of up to ``max_pages`` pages, excluding those larger than
    ``max_page_bytes``. The sample is independent of row order.
    """
    sanitized = labelled.select(
        *(
            F.make_valid_utf8(coalesce_empty(name)).alias(name)
            for name in ("html", "text")
        )
    )
    sample = _sample_pages(sanitized, max_pages, max_page_bytes).toArrow()
    if not len(sample):
        raise ShredlineError("a content model needs at least one labelled page")
    return train(parse_pages(sample["html"].to_pylist()), sample["text"].to_pylist())


def starter_labels(
    pages: DataFrame, num_synthetic: int = 1200, num_sampled: int = 200
) -> DataFrame:
    """Bootstrap training data for an unlabelled corpus.

    Generates ``num_synthetic`` pages in common layouts and samples ``num_sampled`` corpus pages.
    Sampled pages are kept only if they have exactly one ``<article>``, which provides the label.
    """
    synthetic = pages.sparkSession.range(num_synthetic).mapInArrow(
        _generate_synthetic_pages, _LABELLED_SCHEMA
    )
    sample = _sample_pages(
        pages.select("html"), num_sampled, _MAX_EXAMPLE_LENGTH
    ).select(F.make_valid_utf8("html").alias("html"))
    return synthetic.union(sample.mapInArrow(_label_by_article, _LABELLED_SCHEMA))


def _sample_pages(pages: DataFrame, max_pages: int, max_page_bytes: int) -> DataFrame:
    keyed = pages.where(F.octet_length("html") <= max_page_bytes).withColumn(
        "key", F.xxhash64(*pages.columns)
    )
    return keyed.orderBy("key").limit(max_pages).drop("key")


def _extract_batches(batches: Batches, model: ContentModel) -> Batches:
    for batch in split_batches(batches, "html"):
        forest = parse_pages(batch["html"].to_pylist())
        texts = forest.texts_of(model.content_marginals(forest) > 0.5)
        yield batch.append_column("text", pa.array(texts, pa.string())).drop_columns(
            "html"
        )


def _generate_synthetic_pages(batches: Batches) -> Batches:
    for batch in batches:
        pages = [
            dict(zip(("html", "text"), compose_page(seed)))
            for seed in batch["id"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(pages)


def _label_by_article(batches: Batches) -> Batches:
    for batch in split_batches(batches, "html"):
        forest = parse_pages(batch["html"].to_pylist())
        is_article = forest.group == GROUP["article"]
        in_article = forest.count_above(is_article) > 0
        texts = forest.texts_of(
            in_article
            & (
                forest.count_above(in_article & ~is_article & is_boilerplate(forest))
                == 0
            )
        )
        yield batch.append_column("text", pa.array(texts)).filter(
            forest.sum_below(is_article)[forest.depth == 0] == 1
        )
