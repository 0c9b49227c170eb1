"""Registration of tables and partitions in the Spark catalog.

The tables are external, so dropping a table or partition does not delete any files.
"""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tallygate.functions.sql_text import quote_name, quote_sql_literal
from tallygate.runtime.folders import Folder
from tallygate.sources.table_versions import UNPARTITIONED, Version

_SHAPE_PROPERTY = "tallygate.shape"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the catalog properties of a table or view."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def create_namespace(root: Folder, namespace: str) -> None:
    location = quote_sql_literal((root / namespace).qualified)
    root.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_name(namespace)} LOCATION {location}"
    )


def register_table(root: Folder, namespace: str, name: str, version: Version) -> None:
    """Point the qualified table ``name`` at ``version``, reusing its catalog entry if possible."""
    spark = root.spark
    is_unpartitioned = version.partition_by is None
    location = quote_sql_literal(version.location(UNPARTITIONED).qualified)
    if not spark.catalog.tableExists(name):
        create_namespace(root, namespace)
    else:
        registered_shape = get_table_properties(spark, name).get(_SHAPE_PROPERTY)
        if registered_shape is None:
            raise ValueError(
                f"The catalog already has a {name} that was not created here"
            )
        if registered_shape == version.shape and is_unpartitioned:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        spark.sql(f"DROP TABLE {name}")
    partition_clause = (
        ""
        if is_unpartitioned
        else f"PARTITIONED BY ({quote_name(version.partition_by)})"
    )
    spark.sql(
        f"CREATE TABLE {name} ({version.schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {location} TBLPROPERTIES ('{_SHAPE_PROPERTY}' = '{version.shape}')"
    )
    if not is_unpartitioned:
        register_partitions(name, version, version.partitions())


def register_partitions(
    name: str, version: Version, partitions: Collection[str], *, anew: bool = False
) -> None:
    """Add any missing ``partitions`` to the catalog. With ``anew``, drop and re-add all of them."""

    def format_partition_spec(partition: str) -> str:
        value = partition_value(partition)
        literal = "NULL" if value is None else quote_sql_literal(value)
        return f"PARTITION ({quote_name(version.partition_by)} = {literal})"

    if not partitions:
        return
    spark = version.folder.spark
    partition_clauses = " ".join(
        f"{format_partition_spec(partition)} LOCATION {quote_sql_literal(version.location(partition).qualified)}"
        for partition in partitions
    )
    if anew:
        spark.sql(
            f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(format_partition_spec, partitions))}"
        )
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}")


def partition_value(partition: str) -> str | None:
    """Parse the value from a ``column=value`` partition name, or ``None`` for the null partition."""
    value = unquote(partition.partition("=")[2])
    return None if value == _NULL_PARTITION else value
