"""Join a large table to a smaller one when the join key may be skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.runtime.scratch import materialize_with_aggregates

MAX_BROADCAST_BYTES = 32 << 20
SALTS = 16
MAX_HOT_KEYS = 65_536
MIN_ROWS_PER_SALT = 256


class LookupTable:
    """A lookup table joined on ``join_keys``. It is materialized once and sized during the write."""

    def __init__(self, table: DataFrame, *join_keys: str):
        size_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
        self.table, metrics = materialize_with_aggregates(
            table, "lookup", size=size_bytes
        )
        self._keys = list(join_keys)
        self._is_small = (metrics["size"] or 0) <= MAX_BROADCAST_BYTES

    def attach_to(self, rows: DataFrame, row_key: str, how: str = "left") -> DataFrame:
        """Join the lookup's columns to ``rows``. By default, they are null for unmatched keys.

        A small lookup is broadcast. Otherwise the join is salted by ``row_key``, unless that is
        already a join key and so distributes the rows evenly. A sort-merge join is forced because
        Spark estimates size from the compressed files and would broadcast all the salted copies.
        """
        if self._is_small:
            return rows.join(F.broadcast(self.table), self._keys, how)
        if row_key in self._keys:
            return rows.join(self.table.hint("merge"), self._keys, how)
        salted = rows.withColumn("_salt", F.pmod(F.hash(row_key), F.lit(SALTS)))
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        )
        return salted.join(replicated.hint("merge"), [*self._keys, "_salt"], how).drop(
            "_salt"
        )


def skew_join_summary(
    rows: DataFrame, summary: DataFrame, key: str, row_key: str
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that has one row per ``key``, with its row count in ``n_rows``.

    The summary may be nearly as large as ``rows``, so only hot keys are salted, each in proportion
    to its row count. Fewer than ``MAX_HOT_KEYS`` keys can exceed the hot-key threshold, which
    bounds the size of the broadcast. ``n_rows`` is dropped from the result.
    """
    summary, metrics = materialize_with_aggregates(
        summary, "summary", total=F.sum("n_rows")
    )
    rows_per_salt = max(MIN_ROWS_PER_SALT, (metrics["total"] or 0) // MAX_HOT_KEYS + 1)
    salt_count = F.ceil(F.col("n_rows") / rows_per_salt)
    hot_keys = summary.filter(F.col("n_rows") > rows_per_salt).select(
        key, salt_count.alias("_salt")
    )
    salted = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(row_key), F.coalesce("_salt", F.lit(1)))
    )
    replicated = summary.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated.drop("n_rows"), [key, "_salt"]).drop("_salt")
