"""SpotSigs fingerprints, with built-in functions only.

Common words are frequent in prose and rare in menus and adverts. A spot signature is such an
anchor with a short chain of the content words that follow it, so a document's signatures describe
its prose and mostly ignore its frame (Theobald et al., "SpotSigs", 2008).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shredline.llm.components import connected_components
from shredline.llm.documents import select_texts_with_ids, let
from shredline.operators.frames import aggregate, attach, get_latest_records, select
from shredline.sinks.folders import ScratchDir

# The commonest function words of English, German, French and Spanish.
COMMON_WORDS = (
    *"a an and are as at be by for from had has have in is it not of on or that the this to was were with".split(),
    *"als auf das dem den der des die ein eine für im ist mit nicht sich und von zu".split(),
    *"au avec dans de du en est et la le les par pas pour que qui sur un une".split(),
    *"al con del el es las lo los no para por se su una y".split(),
)

# A word is a run of letters and digits, or one character of a script that is written without
# spaces. Latin-1 words are tried first only because they match several times faster.
_WORD_PATTERN = "|".join(
    [
        r"[a-z0-9\xDF-\xF6\xF8-\xFF]++(?![\p{L}\p{M}\p{N}])",
        r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]",
        r"[\p{L}\p{M}\p{N}]+",
    ]
)
_BUCKET_KEYS = ["partition", "signature"]
_HEX_DIGITS = 16
_EPSILON = 1e-9


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain_length: int = 2,
    distance: int = 1,
) -> Column:
    """The distinct signatures of a whole text, as an ascending array of 64-bit hashes.

    Case and punctuation are ignored. A chain takes every ``distance``-th content word after its
    anchor, and is cut short by the end of the text. In a text without anchors every word is one.
    A text without words, such as a null or empty one, has its own hash as its only signature.
    """
    text = F.coalesce(text, F.lit(""))

    def chain(anchor: Column, content: Column, following: Column) -> Column:
        steps = range(distance - 1, distance * chain_length, distance)
        return F.xxhash64(anchor, *(F.get(content, following + step) for step in steps))

    def chains(words: Column, spots: Column, content: Column) -> Column:
        anchored = F.transform(
            spots, lambda spot, earlier: chain(words[spot], content, spot - earlier)
        )
        unanchored = F.transform(
            words, lambda word, place: chain(word, words, place + 1)
        )
        wordless = F.array(F.xxhash64(text))
        return (
            F.when(F.size(spots) > 0, anchored)
            .when(F.size(words) > 0, unanchored)
            .otherwise(wordless)
        )

    def signatures(words: Column) -> Column:
        places = F.array_compact(
            F.transform(words, lambda word, place: F.when(word.isin(*anchors), place))
        )
        others = F.filter(words, lambda word: ~word.isin(*anchors))
        return let(
            places,
            lambda spots: let(others, lambda content: chains(words, spots, content)),
        )

    return F.sort_array(
        F.array_distinct(
            let(
                F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0), signatures
            )
        )
    )


def to_fingerprint(signatures: Column) -> Column:
    """Signatures as one string for storage, with 16 hexadecimal digits for each."""
    return F.array_join(
        F.transform(
            signatures, lambda signature: F.lpad(F.hex(signature), _HEX_DIGITS, "0")
        ),
        "",
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """The signatures of a stored fingerprint."""
    digits = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(
        digits, lambda signature: F.conv(signature, 16, -10).cast("long")
    )


def jaccard_similarity(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """The Jaccard similarity of two sets of signatures.

    It cannot exceed the ratio of their lengths. Where that is below ``at_least`` the comparison is
    pruned, and the likeness is 0.
    """
    lengths = F.size(left), F.size(right)
    jaccard = let(
        F.size(F.array_intersect(left, right)),
        lambda shared: shared / (lengths[0] + lengths[1] - shared),
    )
    return F.when(
        F.least(*lengths) / F.greatest(*lengths) >= at_least, jaccard
    ).otherwise(0.0)


def find_matching_documents(
    documents: DataFrame, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """All pairs of different fingerprints with a likeness of at least ``threshold``, which is above 0.

    Documents with equal fingerprints form a class, named by its least id. Classes are partitioned
    by the length of their sets, so that a match lies in one partition or two neighbouring ones, and
    only their rarest signatures are indexed. Rows without an id are left out, and rows that share
    one count once.

    Returns:
        The pairs ``a`` < ``b`` of class ids with their ``likeness``, and each ``doc_id`` with its ``class_id``.
    """
    scratch = ScratchDir.until_exit(documents.sparkSession)
    members, classes = _group_by_fingerprint(documents, scratch)
    index = select(
        scratch.save(_build_prefix_index(classes, threshold)), "*", component="doc_id"
    )
    return (
        _verify_pairs(_generate_candidate_pairs(index, threshold), classes, threshold),
        members,
    )


def find_matching_groups(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each ``doc_id`` with its ``component_id``: the least id that the matches of :func:`matching_documents` reach.

    Each set is first compared with the first set under each of its signatures. Sets that this
    connects are never paired, so a large group of close copies costs time in proportion to its size.
    """
    scratch = ScratchDir.until_exit(documents.sparkSession)
    members, classes = _group_by_fingerprint(documents, scratch)
    index = scratch.save(_build_prefix_index(classes, threshold))

    def labelled(rows: DataFrame, node: str, links: DataFrame) -> DataFrame:
        found = attach(
            rows,
            connected_components(links, scratch).withColumnRenamed("node", node),
            [node],
            "left",
        )
        return found.withColumn("component", F.coalesce("component", node))

    spokes = attach(
        index, aggregate(index, _BUCKET_KEYS, a="min(doc_id)"), _BUCKET_KEYS
    ).where("a != doc_id")
    first = scratch.save(
        _verify_pairs(select(spokes, "a", b="doc_id").distinct(), classes, threshold)
    )
    rest = _verify_pairs(
        _generate_candidate_pairs(labelled(index, "doc_id", first), threshold),
        classes,
        threshold,
    )
    return select(
        labelled(members, "class_id", first.union(rest)),
        "doc_id",
        component_id="component",
    )


def _group_by_fingerprint(
    documents: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Each document's ``class_id``, and the ``signatures`` of the document that names each class."""
    signed = select_texts_with_ids(documents).select(
        "doc_id", spot_signatures(F.col("text")).alias("signatures")
    )
    digested = signed.withColumn(
        "digest", F.sha2(to_fingerprint(F.col("signatures")), 256)
    )
    fingerprints = scratch.save(get_latest_records(digested, ["doc_id"], ["digest"]))
    least = aggregate(fingerprints, ["digest"], class_id="min(doc_id)")
    members = attach(fingerprints.drop("signatures"), least, ["digest"]).select(
        "doc_id", "class_id"
    )
    return members, scratch.save(
        fingerprints.join(select(least, doc_id="class_id"), "doc_id").drop("digest")
    )


def _verify_pairs(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    for side in "ab":
        pairs = attach(
            pairs,
            select(classes, **{side: "doc_id", f"of_{side}": "signatures"}),
            [side],
        )
    alike = jaccard_similarity(F.col("of_a"), F.col("of_b"), threshold)
    # As a generator, the likeness is computed once instead of again for the filter.
    compared = pairs.select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        F.explode(F.array(alike)),
    )
    return compared.toDF("a", "b", "likeness").where(F.col("likeness") >= threshold)


def _build_prefix_index(classes: DataFrame, threshold: float) -> DataFrame:
    """The rarest signatures of each set: just so many that a match cannot lack them all."""
    postings = select(
        classes, "doc_id", length="size(signatures)", signature="explode(signatures)"
    )
    counted = attach(
        postings,
        aggregate(postings, ["signature"], frequency="count(*)"),
        ["signature"],
    )
    rarer = (
        F.row_number().over(
            Window.partitionBy("doc_id").orderBy("frequency", "signature")
        )
        - 1
    )
    ranked = counted.withColumn("rest", F.col("length") - rarer)
    kept = ranked.where(f"rest >= length * {threshold - _EPSILON}d AND frequency > 1")
    partition = f"floor(log({1.01 / threshold}d, length))"
    return select(kept, "signature", "doc_id", "length", "rest", partition=partition)


def _generate_candidate_pairs(index: DataFrame, threshold: float) -> DataFrame:
    """Each set ``a`` with the longer sets ``b`` of other components that it can match from a shared signature on."""
    own = {
        "a": "doc_id",
        "a_length": "length",
        "a_rest": "rest",
        "a_component": "component",
    }
    shorter = select(
        index, "signature", **own, partition="explode(array(partition, partition + 1))"
    )
    longer = select(
        index, *_BUCKET_KEYS, "component", b="doc_id", b_length="length", b_rest="rest"
    )
    visits = attach(
        shorter, index.select(*_BUCKET_KEYS, "component").distinct(), _BUCKET_KEYS
    ).where("component != a_component")
    met = attach(visits, longer, [*_BUCKET_KEYS, "component"]).where(
        "(a_length, a) < (b_length, b)"
    )
    needed = f"(a_length + b_length) * {threshold / (1 + threshold) - _EPSILON}d"
    return met.where(f"least(a_rest, b_rest) >= {needed}").select("a", "b").distinct()
