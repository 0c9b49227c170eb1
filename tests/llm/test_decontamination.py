"""Indexed contamination matching agrees with a brute-force sliding-window search."""

import re
from collections import Counter
from random import Random

import pytest
import regex
from xxhash import xxh64_intdigest

from tallygate.llm import queries
from tallygate.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_matches,
    flag_contaminated,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored,
)

BENCHMARK_ITEMS = [
    (1, generate_text(101, 14)),
    (2, generate_text(102, 60)),
    (3, generate_text(103, 60)),
    (4, generate_text(104, 120)),
    (5, "tick tock " * 12 + generate_text(105, 6)),
    (6, "Rare, short item"),
]


def _words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())


def _hash_shingles(text: str, width: int) -> list[int]:
    words, hashes = _words(text), []
    for start in range(len(words) - width + 1):
        hashes.append(42)
        for word in words[start : start + width]:
            hashes[-1] = xxh64_intdigest(word.encode(), hashes[-1])
    return hashes


def _compute_simhash(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _find_best_window(text: str, item: str) -> tuple[float, int] | None:
    width = min(5, len(_words(item)))
    doc_hashes = _hash_shingles(text, width)
    item_hashes = _hash_shingles(item, width)
    matches = []
    for start in range(max(1, len(doc_hashes) - len(item_hashes) + 1)):
        window = doc_hashes[start : start + len(item_hashes)]
        overlap = (Counter(window) & Counter(item_hashes)).total()
        similarity = overlap / (len(window) + len(item_hashes) - overlap)
        if similarity >= 0.8:
            matches.append((similarity, start))
    return max(matches, key=lambda match: match[0], default=None)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Benchmark items with a few random word edits, standalone or embedded in other text."""
    rng, documents = Random(0), []
    for doc_id in range(150):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        prefix, suffix = (
            generate_text(doc_id + seed_offset, rng.choice([0, 15]))
            for seed_offset in (1000, 2000)
        )
        documents.append((doc_id, f"{prefix} {' '.join(words)} {suffix}"))
    return documents


@pytest.mark.parametrize(
    ("radius", "blocks", "broadcast_bytes"), [(16, 5, 1 << 20), (6, 4, 0)]
)
def test_finds_all_similar_windows_regardless_of_radius(
    spark, rows, monkeypatch, radius, blocks, broadcast_bytes
):
    monkeypatch.setattr(
        "tallygate.operators.lookups.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    expected = [
        (doc_id, item_id, *best_window)
        for doc_id, text in rows
        for item_id, item in BENCHMARK_ITEMS
        if (best_window := _find_best_window(text, item))
    ]
    assert sum(match[2] < 1 for match in expected) >= 5
    config = MatchConfig(radius=radius, blocks=blocks)
    matches_df = find_matches(
        make_documents_df(spark, rows),
        make_documents_df(spark, BENCHMARK_ITEMS, "item_id"),
        config,
    )
    assert_same_rows(
        matches_df.withColumn("document", matches_df.document.doc_id), expected
    )


def test_finds_similar_windows_beyond_hamming_radius(spark):
    def hamming_distance(text: str) -> int:
        return (_compute_simhash(_hash_shingles(text, 5)) ^ fingerprint).bit_count()

    item = generate_text(108, 50)
    words = item.split()
    fingerprint = _compute_simhash(_hash_shingles(item, 5))
    # Synthetic contamination: the benchmark item with one word deliberately replaced.
    variants = (
        " ".join([*words[: n % 50], f"edit{n}", *words[n % 50 + 1 :]])
        for n in range(2000)
    )
    contaminated_rows = list(enumerate(sorted(variants, key=hamming_distance)[-5:]))
    assert (
        hamming_distance(contaminated_rows[0][1]) > MatchConfig().radius
        and hamming_distance(contaminated_rows[-1][1]) >= 20
    )
    matches_df = find_matches(
        make_documents_df(spark, contaminated_rows),
        make_documents_df(spark, [(1, item)], "item_id"),
    )
    expected = [
        (doc_id, 1, *_find_best_window(text, item))
        for doc_id, text in contaminated_rows
    ]
    assert_same_rows(
        matches_df.withColumn("document", matches_df.document.doc_id), expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    leaked_item = BENCHMARK_ITEMS[0][1]
    null_id_item = generate_text(106, 20)
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (9, leaked_item),
        (None, null_id_item),
        (7, None),
        (8, "?!"),
    ]
    reformatted_text = leaked_item.upper().replace(" ", ",\n")
    long_text = f"{generate_text(7, 30_000)} {leaked_item}"
    contaminated_rows = [(70, reformatted_text), (None, null_id_item), (51, long_text)]
    input_df = make_documents_df(
        spark, [*make_edge_case_rows(), *contaminated_rows, contaminated_rows[0]]
    )
    benchmark_df = make_documents_df(spark, items, "item_id")
    assert_same_rows(
        flag_contaminated(input_df, benchmark_df),
        [(doc_id, False, 0, None, 0.0, None) for doc_id, _ in make_edge_case_rows()]
        + [(70, True, 2, 1, 1.0, 0)] * 2
        + [(None, True, 1, None, 1.0, 0), (51, True, 2, 1, 1.0, 30_000)],
    )
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert_same_rows(clean_df.select("doc_id", "text"), make_edge_case_rows())
    assert_input_columns_preserved(clean_df, input_df)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []),
            make_documents_df(spark, BENCHMARK_ITEMS, "item_id"),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, BENCHMARK_ITEMS),
            make_documents_df(spark, [], "item_id"),
        ).count()
        == 6
    )


def test_flags_stored_corpus_without_python_udfs(
    spark, medium_dir, monkeypatch, capsys
):
    original_write = type(spark.range(0)).write

    def explain_and_get_writer(df):
        df.explain()
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_get_writer))
    flagged_df = queries.benchmark_contamination(spark, medium_dir).where(
        "contaminated"
    )
    plans = capsys.readouterr().out
    assert "bit_count" in plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plans
    )

    items = [
        " ".join(_words(item)) for item in stored(medium_dir, "benchmark").values()
    ]
    texts = {
        doc_id: " ".join(_words(text)) for doc_id, text in stored(medium_dir).items()
    }
    contaminated_ids = [
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    ]
    assert contaminated_ids
    assert_same_rows(flagged_df.select("doc_id"), contaminated_ids)


def test_flags_long_document_with_many_matching_windows(spark):
    # Synthetic document with 30,000 windows. Copying all its words per window would take 14 GB.
    document_df = make_documents_df(spark, [(1, "tick tock " * 15_000)])
    benchmark_df = make_documents_df(spark, [(7, "tick tock " * 3)], "item_id")
    assert_same_rows(
        flag_contaminated(document_df, benchmark_df), [(1, True, 1, 7, 1.0, 0)]
    )


def test_does_not_broadcast_windows_or_candidates(spark, rows, capsys):
    find_matches(
        make_documents_df(spark, rows),
        make_documents_df(spark, BENCHMARK_ITEMS, "item_id"),
    ).explain()
    joins = re.findall(r"(\w+Join) \[[^]]*\bfingerprint#", capsys.readouterr().out)
    assert joins == ["SortMergeJoin"]
