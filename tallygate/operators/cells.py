"""Unpivot query results of any schema and size into numbered cells that fit in a single table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tallygate.functions.names import rename_columns_by_position
from tallygate.runtime.dispatch import map_concurrently
from tallygate.runtime.scratch import (
    materialize_with_count,
    release_materialized,
    allocate_scratch_folder,
)
from tallygate.schemas import DOUBLE, INT, LONG, STRING, build_schema
from tallygate.sources.csv_export import to_csv_compatible

CELL_SCHEMA = build_schema(
    position=INT, column_name=STRING, number_value=DOUBLE, text_value=STRING
)

_STORED_CELL_SCHEMA = build_schema(*CELL_SCHEMA, result=INT, part=INT, serial=LONG)


def unpivot_results(spark: SparkSession, results: Sequence[DataFrame]) -> DataFrame:
    """Return one row per cell of each result, with its ``result`` index and its ``row_no``.

    Rows are numbered from 1, sorted by all columns from left to right with nulls first. An empty
    result emits its columns once, as row 0. Each result is range-partitioned and sorted in
    parallel, and row numbers are derived from partition sizes to avoid a single-partition sort.
    """
    folder = allocate_scratch_folder(spark, "cells")

    def write_cells(index: int) -> str:
        path = (folder / str(index)).path
        df, row_count = materialize_with_count(
            to_csv_compatible(rename_columns_by_position(results[index])), "result"
        )
        cell_structs = map(
            _to_cell_struct, range(len(df.columns)), results[index].columns, df.schema
        )
        partitioned_df = _range_partition_rows(df)
        if row_count == 0:
            partitioned_df = spark.range(1).to(partitioned_df.schema.toNullable())
        unpivoted_df = partitioned_df.select(
            F.inline(F.array(*cell_structs)), "part", "serial"
        )
        unpivoted_df.withColumn("result", F.lit(index)).write.parquet(path)
        release_materialized(df)
        return path

    cells = spark.read.schema(_STORED_CELL_SCHEMA).parquet(
        *map_concurrently(spark, write_cells, range(len(results)))
    )
    partitions = cells.filter("position = 1").groupBy("result", "part")
    partitions = partitions.agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_row_no = F.sum("size").over(Window.partitionBy("result").orderBy("part"))
    offsets = partitions.select(
        "result", "part", (last_row_no - F.col("last_serial")).alias("offset")
    )
    row_no = F.coalesce(F.col("serial") + F.col("offset"), F.lit(0)).alias("row_no")
    return cells.join(offsets, ["result", "part"], "left").select(
        "result", row_no, *CELL_SCHEMA.names
    )


def _range_partition_rows(materialized_df: DataFrame) -> DataFrame:
    # The last key lets range partitioning split heavily duplicated rows, which avoids skew.
    sorted_df = materialized_df.select("*", "_metadata.row_index").orderBy(
        *materialized_df.columns, "row_index"
    )
    position_columns = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    return sorted_df.withColumns(position_columns)


def _to_cell_struct(index: int, name: str, field: StructField) -> Column:
    value, null = F.col(field.name), F.lit(None)
    number, text = (
        (value, null) if isinstance(field.dataType, NumericType) else (null, value)
    )
    return F.struct(F.lit(index + 1), F.lit(name.lower()), number, text).cast(
        CELL_SCHEMA
    )
