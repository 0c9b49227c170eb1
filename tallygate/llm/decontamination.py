"""Detect benchmark contamination in documents using only built-in Spark functions.

1. Convert texts to sequences of hashed word shingles, ignoring case and punctuation.
2. Slide a window of each item's size over each document. Prune windows with too few benchmark
   shingles to pass step 4, which does not affect recall, and compute a SimHash for the rest.
3. Split fingerprints into blocks and index the items by each block. Two fingerprints within the
   Hamming radius nearly agree in at least one block, so probing around each block finds them all
   (Norouzi et al., "Fast search in Hamming space with multi-index hashing", 2012). No radius covers
   every similar window, so those beyond it are found by prefix filtering on the rarest shingles.
4. Accept a candidate if the weighted Jaccard similarity of window and item meets the threshold,
   weighting each shingle by its frequency.

The documents are scanned twice. Windows and their candidates both grow with the corpus, so they
use a sort-merge join, which can spill to disk. Every other table is size-checked before it is
broadcast, and falls back to a salted join if it is too large.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.text import evaluate_once
from tallygate.llm.documents import (
    WORD_CHARACTERS,
    document_key,
    key_by_document,
    sanitize_text,
)
from tallygate.operators.lookups import LookupTable
from tallygate.runtime.scratch import materialize

_FINGERPRINT_BITS = 64
_EPSILON = 1e-9
# Include the document in the join key so that a passage shared by many documents does not cause skew.
_PROBE_COLUMNS = ["document", "size", "fingerprint"]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    At a similarity of 0.8, fingerprints differ in 10 bits on average, and in more than 16 for about
    1% of windows. An exact copy of an item's words always has the same fingerprint as the item.
    ``radius`` and ``blocks`` only determine which index finds a window; they do not affect recall.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 16
    blocks: int = 5


def find_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the most similar window for each matching ``document`` key and ``item_id``.

    Each row has the window's ``similarity`` and zero-based ``first_word`` offset; ties go to the
    earliest window. Items shorter than one shingle must match exactly, and items with no words
    never match. Duplicate items count once, and a null ``item_id`` is treated as a regular id.
    The cost of a match is quadratic in the item's length.
    """
    items = materialize(_shingle_benchmark_items(benchmark, config), "benchmark-items")
    windows = materialize(_find_candidate_windows(documents, items, config), "windows")
    near_pairs = _join_items_within_radius(
        windows.select(*_PROBE_COLUMNS), items, config
    )
    far_pairs = _join_items_beyond_radius(windows, items, config)
    candidate_pairs = windows.join(
        near_pairs.union(far_pairs).distinct().hint("merge"), _PROBE_COLUMNS
    )
    item_lookup = LookupTable(
        items.drop("width", "shingles"), "size", "item_fingerprint"
    )
    candidates = item_lookup.attach_to(candidate_pairs, "document", "inner")

    overlap = F.size(F.array_intersect("occurrences", "item_occurrences"))
    similarity = overlap / (
        F.size("occurrences") + F.size("item_occurrences") - overlap
    )
    best_window = F.max(
        F.struct("similarity", (-F.col("start")).alias("earliness"))
    ).alias("best")
    return (
        candidates.withColumn("similarity", evaluate_once(similarity))
        .filter(F.col("similarity") >= config.min_similarity)
        .groupBy("document", "item_id")
        .agg(best_window)
        .withColumn("first_word", -F.col("best.earliness"))
        .select("document", "item_id", "best.similarity", "first_word")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and its match count, ``n_items``.

    ``item_id``, ``similarity`` and ``first_word`` describe the best match, with ties going to the
    lowest item id; without a match they are null, 0 and null. Null and empty texts are clean, as
    are all texts if the benchmark is empty. Duplicate rows and null ids are preserved, extra
    columns are ignored, and empty input produces empty output.
    """
    best_match = F.min(
        F.struct(-F.col("similarity"), "item_id", "similarity", "first_word")
    )
    matches = find_matches(documents, benchmark, config).groupBy("document")
    matches = matches.agg(F.count("*").alias("n_items"), best_match.alias("best"))
    keys = documents.select(document_key().alias("document"))
    return (
        LookupTable(matches, "document")
        .attach_to(keys, "document")
        .select(
            "document.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
            "best.first_word",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    matched_keys = (
        find_matches(documents, benchmark, config).select("document").distinct()
    )
    clean = LookupTable(matched_keys, "document").attach_to(
        key_by_document(documents), "document", "left_anti"
    )
    return clean.select("row.*")


def _shingle_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute each item's shingles, their ``width`` and count (``size``), fingerprint and occurrences."""
    return (
        benchmark.select("item_id", evaluate_once(_words()).alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("width", F.least(F.size("words"), F.lit(config.shingle_words)))
        .withColumn("size", _shingle_count())
        .withColumn("shingles", evaluate_once(_shingle_hashes()))
        .select(
            "item_id",
            "width",
            "size",
            "shingles",
            *_fingerprint_and_occurrences("item_"),
        )
    )


def _find_candidate_windows(
    documents: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the windows that share enough shingles with same-size items to possibly match one."""
    widths = items.agg(F.collect_set("width")).first()[0] or [config.shingle_words]
    item_shingles = items.select(
        "width", "size", F.explode("shingles").alias("shingle")
    ).distinct()
    texts = documents.select(document_key().alias("document"), "text")
    document_shingles = (
        texts.select("document", evaluate_once(_words()).alias("words"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("length", _shingle_count())
        .filter(F.col("length") > 0)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .select(
            "document",
            "length",
            "place",
            _shingle_hash_at(F.col("place")).alias("shingle"),
        )
    )
    window_starts = (
        LookupTable(item_shingles, "shingle")
        .attach_to(document_shingles, "document", "inner")
        .groupBy("document", "width", "size")
        .agg(
            F.max("length").alias("length"),
            F.sort_array(F.collect_set("place")).alias("hits"),
        )
        .select(
            "document",
            "width",
            "size",
            evaluate_once(_candidate_window_starts(config)).alias("starts"),
        )
        .filter(F.size("starts") > 0)
    )
    # Spark holds all of a document's windows in memory at once, so keep only each window's words.
    window_words = F.slice(
        "words", F.col("start") + 1, F.col("size") + F.col("width") - 1
    )
    return (
        LookupTable(window_starts, "document")
        .attach_to(texts, "document", "inner")
        .withColumn("words", evaluate_once(_words()))
        .withColumn("start", F.explode("starts"))
        .withColumn("words", window_words)
        .withColumn("shingles", evaluate_once(_shingle_hashes()))
        .select("document", "start", "size", *_fingerprint_and_occurrences())
    )


def _min_shared_shingles(config: MatchConfig) -> Column:
    """Return the minimum number of shingles a window must share to match an item of ``size``."""
    return F.greatest(
        F.ceil(F.col("size") * config.min_similarity - _EPSILON).cast("int"), F.lit(1)
    )


def _candidate_window_starts(config: MatchConfig) -> Column:
    """Return the start offsets of ``size``-shingle windows that cover enough of the sorted ``hits``.

    Each window is generated from the first hit it covers. A document with fewer than ``size``
    shingles is treated as a single window.
    """
    hits = F.col("hits")
    size = F.col("size")
    min_hits = _min_shared_shingles(config)

    def starts_for_hit(hit: Column, index: Column) -> Column:
        last_required_hit = F.get(hits, index + min_hits - 1)
        low = F.greatest(
            last_required_hit - size + 1, F.get(hits, index - 1) + 1, F.lit(0)
        )
        high = F.least(hit, F.greatest(F.col("length") - size, F.lit(0)))
        return F.when(
            last_required_hit.isNotNull() & (low <= high), F.sequence(low, high)
        )

    return F.flatten(F.array_compact(F.transform(hits, starts_for_hit)))


def _join_items_within_radius(
    fingerprints: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each window to every ``item_fingerprint`` within the radius. Pairs may be duplicated."""
    index = items.select("size", "item_fingerprint").distinct()
    index = index.select(
        "*", _explode_blocks("item_fingerprint", config).alias("block", "value")
    )
    probes = (
        fingerprints.select(
            "*", _explode_blocks("fingerprint", config).alias("block", "value")
        )
        .withColumn("flips", F.explode(_bit_flip_masks(config)[F.col("block")]))
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flips")))
    )
    return (
        LookupTable(index, "size", "block", "value")
        .attach_to(probes, "document", "inner")
        .filter(_hamming_distance() <= config.radius)
        .select(*_PROBE_COLUMNS, "item_fingerprint")
    )


def _join_items_beyond_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each window to every candidate ``item_fingerprint`` beyond the radius.

    Uses prefix filtering: a window missing at most n of an item's shingles must contain one of any
    n + 1. Indexing the rarest keeps boilerplate shared by many items from joining each of them to
    every window. Pairs may be duplicated.
    """
    item_shingles = (
        items.withColumn("item", F.xxhash64("item_occurrences"))
        .select(
            "size",
            "item",
            "item_fingerprint",
            F.explode("item_occurrences").alias("shingle"),
        )
        .distinct()
    )
    rarity_window = Window.partitionBy("size", "item", "item_fingerprint").orderBy(
        "count", "shingle"
    )
    index = (
        LookupTable(item_shingles.groupBy("size", "shingle").count(), "size", "shingle")
        .attach_to(item_shingles, "item", "inner")
        .withColumn("rarity", F.row_number().over(rarity_window))
        .filter(F.col("rarity") <= F.col("size") - _min_shared_shingles(config) + 1)
        .select("size", "shingle", "item_fingerprint")
    )
    probes = windows.select(*_PROBE_COLUMNS, F.explode("occurrences").alias("shingle"))
    return (
        LookupTable(index, "size", "shingle")
        .attach_to(probes, "document", "inner")
        .filter(_hamming_distance() > config.radius)
        .select(*_PROBE_COLUMNS, "item_fingerprint")
    )


def _hamming_distance() -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))


def _block_bit_ranges(config: MatchConfig) -> list[range]:
    return [
        range(
            _FINGERPRINT_BITS * block // config.blocks,
            _FINGERPRINT_BITS * (block + 1) // config.blocks,
        )
        for block in range(config.blocks)
    ]


def _explode_blocks(fingerprint_col: str, config: MatchConfig) -> Column:
    """Explode a fingerprint into one row per block, with the block's index and value."""
    values = (
        F.shiftrightunsigned(
            F.shiftleft(fingerprint_col, _FINGERPRINT_BITS - bits.stop),
            _FINGERPRINT_BITS - len(bits),
        )
        for bits in _block_bit_ranges(config)
    )
    return F.posexplode(F.array(*values))


def _bit_flip_masks(config: MatchConfig) -> Column:
    """Return, for each block, all XOR masks that flip at most its share of the radius in bits.

    By the pigeonhole principle, a fingerprint within the radius cannot exceed that in every block.
    """
    masks = [
        [
            sum(1 << bit for bit in flipped)
            for count in range((config.radius - block) // config.blocks + 1)
            for flipped in combinations(range(len(bits)), count)
        ]
        for block, bits in enumerate(_block_bit_ranges(config))
    ]
    return F.from_json(F.lit(str(masks)), "array<array<long>>")


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(sanitize_text()), F.lit(f"[{WORD_CHARACTERS}]+"), 0
    )


def _shingle_count() -> Column:
    return F.size("words") - F.col("width") + 1


def _shingle_hash_at(place: Column) -> Column:
    return F.xxhash64(F.slice("words", place + 1, F.col("width")))


def _shingle_hashes() -> Column:
    return F.transform(F.sequence(F.lit(0), _shingle_count() - 1), _shingle_hash_at)


def _fingerprint_and_occurrences(prefix: str = "") -> tuple[Column, Column]:
    """Return the SimHash ``fingerprint`` of ``shingles`` and a distinct hash for each occurrence.

    The Jaccard similarity of two occurrence sets equals the shingles' weighted Jaccard similarity.
    """

    def append_majority_bit(fingerprint: Column, bit: Column) -> Column:
        votes = F.size(
            F.filter("shingles", lambda shingle: F.getbit(shingle, bit) == 1)
        )
        return F.shiftleft(fingerprint, 1).bitwiseOR(
            (2 * votes > F.size("shingles")).cast("long")
        )

    def hash_occurrences(sorted_shingles: Column) -> Column:
        def hash_occurrence(shingle: Column, index: Column) -> Column:
            repeat_hash = F.xxhash64(
                shingle, index - F.array_position(sorted_shingles, shingle)
            )
            return F.when(
                F.get(sorted_shingles, index - 1) == shingle, repeat_hash
            ).otherwise(shingle)

        return F.transform(sorted_shingles, hash_occurrence)

    bits = F.sequence(F.lit(_FINGERPRINT_BITS - 1), F.lit(0))
    return (
        F.aggregate(bits, F.lit(0).cast("long"), append_majority_bit).alias(
            f"{prefix}fingerprint"
        ),
        F.transform(F.array(F.sort_array("shingles")), hash_occurrences)[0].alias(
            f"{prefix}occurrences"
        ),
    )
