"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable
from functools import cache
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 345 !?",
    "one",
    "It's  what we'll say:\n\n  they're 'quoted', ok?",
    "ÉTÉ à Zürich, 北京 😀 é   x\x1c\x85y",
    "end<|endoftext|>start <|endoftext|> <|startoftext|>, <|endof",
    "nul\x00byte",
    "z" * 20_000,
]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    *"row document fingerprint span start score label guess first ids rest words size".split(),
    *"serial draw content page ranges shingle width _salt".split(),
    "a.b c",
]


def generate_text(seed: int, num_words: int, words_per_sentence: int = 9) -> str:
    """Generate sentences of random syllables, unique to the given seed."""
    rng = Random(seed)
    syllables = [c + v for c in "bdfgklmnprst" for v in "aeiou"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + "." * (n % words_per_sentence == 0) for n, word in enumerate(words, 1)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, and reused, null and extreme ids."""
    duplicate_row = (50, generate_text(1, 40))
    invalid_id_rows = [
        (51, generate_text(2, 30)),
        (51, generate_text(3, 30)),
        (None, generate_text(4, 30)),
        (None, None),
    ]
    extreme_id_rows = [
        (-(2**63), generate_text(5, 30)),
        (2**63 - 1, generate_text(6, 60_000)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        *invalid_id_rows,
        *extreme_id_rows,
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame of (id, text[, lang]) rows in a few partitions, plus ``COLLIDING_COLUMNS``."""
    schema = pa.schema(
        {id_column: pa.int64(), "text": pa.string(), "lang": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = (F.lit(name).alias(name) for name in COLLIDING_COLUMNS)
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_columns)


def make_labels_df(
    spark: SparkSession, label_column: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), label_column: pa.int32()})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def assert_input_columns_preserved(result: DataFrame, input_df: DataFrame) -> None:
    assert result.dtypes == input_df.dtypes
    assert all(list(row[3:]) == COLLIDING_COLUMNS for row in result.collect())


@cache
def stored(data_dir: str, table: str = "documents", column: str = "text") -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(rows.column(0).to_pylist(), rows[column].to_pylist(), strict=True))


def find_connected_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    component_ids, nodes = {}, sorted(nodes)
    for root in nodes:
        queue = [root] if root not in component_ids else []
        component_ids.setdefault(root, root)
        for node in queue:
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids.update(dict.fromkeys(neighbors, root))
            queue += neighbors
    return component_ids
