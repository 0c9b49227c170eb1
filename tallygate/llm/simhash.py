"""Near-duplicate document detection using SimHash (Charikar, 2002).

Grouping reads the text once and never shuffles it. Documents are aggregated by fingerprint before
any comparison, so a large group of exact duplicates is processed as a single fingerprint.
"""

from itertools import batched, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallygate.llm.covering import find_spanning_edges
from tallygate.llm.documents import document_key, key_by_document, sanitize_text
from tallygate.llm.tasks import make_row_udf
from tallygate.operators.graphs import connected_components
from tallygate.operators.lookups import skew_join_summary
from tallygate.runtime.scratch import materialize, materialize_with_count
from tallygate.runtime.sessions import get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint``, and the group's minimum ID as ``component_id``.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    Null, empty and blank texts have fingerprint zero and are grouped like any other. Duplicate rows
    are preserved. Rows with a null ID are grouped too, but ``component_id`` is null only if every
    ID in the group is null. Extra columns are ignored, and empty input produces empty output.
    """
    fingerprints_df = _compute_fingerprints(documents, shingle_words)
    groups_df = _find_group_representatives(fingerprints_df, max_distance).drop(
        "is_first"
    )
    indexed_df = fingerprints_df.withColumn("serial", F.col("_metadata.row_index"))
    return skew_join_summary(indexed_df, groups_df, "fingerprint", "serial").select(
        "document.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``group_near_duplicates``.

    The row with the minimum ID is kept. A text hash breaks ties between equal or null IDs. Among
    rows with the same ID and text, the choice is arbitrary.
    """
    groups_df = _find_group_representatives(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    representatives_df = groups_df.filter("is_first").select(
        F.col("first").alias("document")
    )
    keyed_df = key_by_document(documents).dropDuplicates(["document"])
    return keyed_df.join(representatives_df, "document", "left_semi").select("row.*")


def fingerprint_of(shingle_words: int, content: bytes) -> int:
    """Compute the SimHash of ``content`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. Shingles are weighted by frequency, and a text
    with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = content.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_weights = np.zeros(64, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8), bitorder="little")
        bit_weights += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16) * np.int64(
            2
        ) - len(batch)
    return np.packbits(bit_weights > 0, bitorder="little").view("<i8").item()


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_udf = make_row_udf(
        documents.sparkSession, "long", fingerprint_of, shingle_words
    )
    fingerprints_df = documents.select(
        document_key().alias("document"),
        fingerprint_udf(sanitize_text().cast("binary")).alias("fingerprint"),
    )
    return materialize(fingerprints_df, "fingerprints")


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each fingerprint with its ``n_rows`` and its group's ``first`` document.

    ``is_first`` is true for the fingerprint that belongs to that document.
    """
    # Each fingerprint is replicated many times later, so the small input size must not determine
    # the number of tasks.
    distinct_df, num_fingerprints = materialize_with_count(
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("document").alias("own_first"), _row_count())
        .repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession), "fingerprint"
        ),
        "distinct-fingerprints",
    )
    edges_df = find_spanning_edges(
        distinct_df.select("fingerprint"), num_fingerprints, max_distance
    )
    components_df = connected_components(materialize(edges_df, "links")).toDF(
        "fingerprint", "component"
    )
    members_df = materialize(distinct_df.join(components_df, "fingerprint"), "members")
    representatives_df = members_df.groupBy("component").agg(
        F.min("own_first").alias("first"), _row_count()
    )
    assignments_df = skew_join_summary(
        members_df, representatives_df, "component", "fingerprint"
    )
    representative = F.coalesce("first", "own_first")
    return distinct_df.join(
        assignments_df.select("fingerprint", "first"), "fingerprint", "left"
    ).select(
        "fingerprint",
        "n_rows",
        representative.alias("first"),
        (representative == F.col("own_first")).alias("is_first"),
    )


def _row_count() -> Column:
    return F.count("*").alias("n_rows")
