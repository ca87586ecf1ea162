"""Near-duplicate detection using SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search,
so a text that occurs a billion times is probed only once.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    struct,
)

from tripflow.llm.components import connected_components
from tripflow.llm.pigeonhole import (
    FINGERPRINT_BITS,
    bit_matrix,
    find_near_duplicate_links,
)
from tripflow.llm.verdicts import apply_copy_counts, row_key
from tripflow.llm.workers import apply_row_udf, encode_utf8
from tripflow.sources.scratch import staged

HASH_SEED = 42

# Shingles per batch, small enough that the 16-bit vote counters cannot overflow.
_VOTE_BATCH_SIZE = 2**15


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 of each space-joined, ASCII-lowercased word shingle. A text with too few words is one shingle."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash (the bits set in over half of the shingle hashes), or 0 if there are no words."""
    hashes = shingle_hashes(text, shingle_words)
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        votes += bit_matrix(hashes[start : start + _VOTE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _find_duplicate_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the representative row (``first``) and ``group_size`` for each fingerprint in a multi-row component."""
    aggregations = F.min("first").alias("first"), F.sum("group_size").alias(
        "group_size"
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "entry")
    distinct = staged(
        fingerprints.withColumns({"first": sort_key, "group_size": lit(1)})
        .groupBy("fingerprint")
        .agg(*aggregations)
    )
    roots = connected_components(
        find_near_duplicate_links(distinct, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = staged(
        with_roots.groupBy("root").agg(*aggregations).filter(col("group_size") > 1)
    )
    return (
        with_roots.select("fingerprint", "root").join(components, "root").drop("root")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint``, ``component_id``, ``group_size``, ``kept`` and ``row_key``.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have fingerprint zero and are
    linked like any other. Exactly one row per component is kept, even if rows are identical.
    ``component_id`` is null only if every id in the component is null.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive, and max_distance from 0 to {FINGERPRINT_BITS - 1}"
        )
    fingerprint_col = apply_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "long", encode_utf8()
    ).alias("fingerprint")
    fingerprints = staged(
        docs.select(
            "doc_id",
            row_key(),
            fingerprint_col,
            monotonically_increasing_id().alias("entry"),
        )
    )
    return fingerprints.join(
        _find_duplicate_groups(fingerprints, max_distance), "fingerprint", "left"
    ).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce(col("first.entry") == col("entry"), lit(True)).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the row that :func:`find_near_duplicates` keeps from each component, unchanged."""
    return apply_copy_counts(
        docs, find_near_duplicates(docs, shingle_words, max_distance), col("kept")
    )
