"""File store for exports. Files are written, read and moved on the executors.

An export is either a single file or a folder of part files with a success marker.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygate.functions.links import percent_decode, percent_encode
from tallygate.operators.lookups import LookupTable
from tallygate.runtime.dispatch import observe_aggregates
from tallygate.runtime.folders import Folder
from tallygate.runtime.scratch import materialize, materialize_with_aggregates
from tallygate.runtime.sessions import get_shuffle_partitions
from tallygate.schemas import INT, LONG, STRING, STRING_ARRAY, build_schema
from tallygate.sources import file_tasks

OPERATIONS_PER_TASK = 500

_DIGESTS = build_schema(uri=STRING, sha256=STRING, line_feeds=LONG)
_FAILED_MOVES = build_schema(dst=STRING, error=STRING)
_PLANNED_MOVES = build_schema(*_FAILED_MOVES, step=INT, source=STRING, target=STRING)


class FileStore:
    """Files under ``folder``, addressed by store paths such as ``kyc/reports/a_DRAFT.csv``.

    Methods that modify files run eagerly and materialize their results, so reusing a result never
    repeats the side effect. Failures are reported per file in ``error`` and do not affect others.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Write each ``path`` from its ``content``, or by copying the URI in ``source``.

        Returns ``path``, the columns in ``keep`` and ``error``.
        """
        content = F.col("content") if "content" in files.columns else F.lit(None)
        source = F.col("source") if "source" in files.columns else F.lit(None)
        requests_df = files.select(
            "path",
            *keep,
            content.cast("binary").alias("content"),
            source.cast("string").alias("source"),
        )
        result_schema = build_schema(
            *requests_df.drop("content", "source").schema, error=STRING
        )
        results_df = _repartition_for_file_io(requests_df, "path").mapInArrow(
            self._task(file_tasks.write_files), result_schema
        )
        return materialize(results_df, "written-files")

    def write_lines(self, lines_df: DataFrame) -> DataFrame:
        """Write one text file per ``path``, with rows ordered by ``line_no`` and then ``line``.

        Lines are sorted by Spark and streamed, so no file has to fit in memory. Returns the
        ``path`` and ``error`` of the files that failed.
        """
        return materialize(self._line_failures(lines_df), "unwritten-files")

    def write_all_lines(self, lines_df: DataFrame) -> None:
        """Like ``write_lines``, but raise ``OSError`` if any file fails."""
        if error := observe_aggregates(
            self._line_failures(lines_df), error=F.min("error")
        )["error"]:
            raise OSError(error)

    def parts(self, paths_df: DataFrame) -> DataFrame:
        """Return one (``path``, ``file``) row per data file of each existing export."""
        distinct_paths_df = _repartition_by_row_count(
            paths_df.select("path").dropna().distinct(), "path"
        )
        parts_schema = build_schema(path=STRING, file=STRING)
        return run_file_tasks(
            distinct_paths_df, self._task(file_tasks.list_parts), parts_schema
        )

    def read_lines(self, parts_df: DataFrame) -> DataFrame:
        """Return ``path``, ``file``, ``line_no`` and ``line`` for each line of the part files."""
        lines_schema = build_schema(path=STRING, file=STRING, line_no=LONG, line=STRING)
        files_df = _repartition_for_file_io(parts_df.select("path", "file"), "file")
        return run_file_tasks(files_df, self._task(file_tasks.read_lines), lines_schema)

    def read_records(self, parts_df: DataFrame) -> DataFrame:
        """Return ``path``, ``header`` and ``fields`` per CSV record. File schemas may differ."""
        records_schema = build_schema(
            path=STRING, header=STRING_ARRAY, fields=STRING_ARRAY
        )
        files_df = _repartition_for_file_io(parts_df.select("path", "file"), "file")
        return run_file_tasks(
            files_df, self._task(file_tasks.read_records), records_schema
        )

    def digests(self, paths_df: DataFrame) -> DataFrame:
        """Return the ``sha256`` and unquoted ``line_feeds`` count of each single-file export."""
        prefix = f"{self.folder.uri}/"
        files_df = self.parts(paths_df).where("file = path")
        uris_df = files_df.select(
            F.concat(F.lit(prefix), percent_encode(F.col("path"))).alias("uri")
        )
        path = percent_decode(F.substr("uri", F.lit(len(prefix) + 1)))
        return (
            digest_files(_repartition_for_file_io(uris_df, "uri"))
            .withColumn("path", path)
            .drop("uri")
        )

    def move(self, moves_df: DataFrame) -> DataFrame:
        """Move each existing export from ``src`` to ``dst``, replacing any older export.

        Returns ``dst`` and ``error`` for destinations left without an export. The operation is
        idempotent: a move completed by an earlier run succeeds, and an interrupted one is resumed.
        Folders are moved file by file across many tasks, with the success marker last.
        """
        # Group by destination so that a single task handles it, even if many reports link to it.
        requests_df = moves_df.groupBy("dst").agg(
            F.sort_array(F.collect_set("src")).alias("sources")
        )
        begin_task, continue_task = map(
            self._task, (file_tasks.begin_promotion, file_tasks.continue_promotion)
        )
        planned_df, aggregates = materialize_with_aggregates(
            run_file_tasks(
                _repartition_by_row_count(requests_df, "dst"),
                begin_task,
                _PLANNED_MOVES,
            ),
            "planned-moves",
            steps=F.collect_set("step"),
        )
        failures_df = planned_df.select(*_FAILED_MOVES.names).dropna()
        for step in sorted(aggregates["steps"]):
            pending_df = planned_df.where(F.col("step") == step).join(
                failures_df, "dst", "left_anti"
            )
            pending_df = _repartition_by_row_count(
                pending_df.select("dst", "source", "target"), "source"
            )
            failures_df = failures_df.union(
                materialize(
                    run_file_tasks(pending_df, continue_task, _FAILED_MOVES), "moves"
                )
            )
        return failures_df.groupBy("dst").agg(F.min("error").alias("error"))

    def scan(self, pattern: str = "*") -> DataFrame:
        """Return ``path``, ``content`` and ``modified_at`` for files whose name matches a glob."""
        self.folder.create()
        reader = self.folder.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=pattern
        )
        return reader.load(self.folder.path, "binaryFile").select(
            F.substr("path", F.lit(len(self.folder.qualified) + 2)).alias("path"),
            "content",
            F.col("modificationTime").alias("modified_at"),
        )

    def _line_failures(self, lines_df: DataFrame) -> DataFrame:
        sorted_df = _repartition_for_file_io(lines_df, "path").sortWithinPartitions(
            "path", "line_no", "line"
        )
        task = self._task(file_tasks.write_lines)
        return sorted_df.select("path", "line").mapInArrow(
            task, "path string, error string"
        )

    def _task(self, operation: Callable) -> Callable:
        return partial(operation, self.folder.uri)


class TableBackedFileStore:
    """A read-only file store backed by a table of ``path`` and ``content``."""

    def __init__(self, files: DataFrame):
        self._files = files

    def parts(self, paths_df: DataFrame) -> DataFrame:
        return self._among(
            self._files.select("path", F.col("path").alias("file")), paths_df
        )

    def read_lines(self, parts_df: DataFrame) -> DataFrame:
        exploded_lines = F.posexplode(
            F.split(F.col("content").cast("string"), "\n")
        ).alias("place", "line")
        return (
            self._among(self._files, parts_df)
            .select("path", F.col("path").alias("file"), exploded_lines)
            .select("path", "file", (F.col("place") + 1).alias("line_no"), "line")
        )

    def digests(self, paths_df: DataFrame) -> DataFrame:
        """Compute digests and line feed counts before the join to avoid shuffling file content."""
        text = F.col("content").cast("string")
        line_feeds = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
        digests_df = self._files.select(
            "path",
            F.sha2("content", 256).alias("sha256"),
            line_feeds.cast("long").alias("line_feeds"),
        )
        return self._among(materialize(digests_df, "digests"), paths_df)

    @staticmethod
    def _among(rows: DataFrame, paths_df: DataFrame) -> DataFrame:
        return LookupTable(paths_df.select("path").distinct(), "path").attach_to(
            rows, "path", "left_semi"
        )


def run_file_tasks(
    rows: DataFrame, operation: Callable, schema: StructType
) -> DataFrame:
    """Apply a ``file_tasks`` function to the values of each row and return the rows it yields."""
    task = partial(file_tasks.for_each_row, operation, to_arrow_schema(schema))
    return rows.mapInArrow(task, schema)


def digest_files(uris_df: DataFrame) -> DataFrame:
    """Stream the file at each URI and return its ``uri``, ``sha256`` and ``line_feeds``."""
    return run_file_tasks(uris_df, file_tasks.digest_file, _DIGESTS)


def _repartition_by_row_count(df: DataFrame, key: str) -> DataFrame:
    """Repartition based on row count, for rows that each cost one file system call."""
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(1, min(row_count, parallelism), row_count // OPERATIONS_PER_TASK), key
    )


def _repartition_for_file_io(df: DataFrame, key: str) -> DataFrame:
    """Repartition to the session's shuffle partition count, for whole-file reads and writes."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)
