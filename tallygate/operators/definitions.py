"""Parse report definition files and resolve the active definition of each report.

A definitions file is valid if it is a single JSON array of objects. When entries share a report
name, the last one is active. Entries without a name are never active.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallygate.functions.json_text import STRICT_JSON_OPTIONS, is_json_array_of_objects
from tallygate.functions.text import is_non_empty, default_if_empty
from tallygate.operators.lookups import LookupTable
from tallygate.operators.ordering import forward_fill
from tallygate.runtime.scratch import materialize
from tallygate.schemas import DEFINITION


def is_valid_file() -> Column:
    return is_json_array_of_objects(F.col("content"))


def parse_definition_entries(files: DataFrame) -> DataFrame:
    """Return one row per entry in each valid file, with its 0-based ``pos`` and definition fields."""
    return _explode_entries(files.filter(is_valid_file()))


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return the invalid files, each with a ``reason`` to report to its author."""
    content = F.col("content")
    reason = (
        F.when(content.rlike(r"\A\s*+\z"), "empty")
        .when(~content.rlike(r"\A\s*+\["), "not_an_array")
        .otherwise("malformed_array")
    )
    return files.filter(~is_valid_file()).withColumn("reason", reason).drop("content")


def get_active_definitions(entries: DataFrame, *file_columns: str) -> DataFrame:
    """Deduplicate entries by report name, keeping the last row and adding its name's ``entry_count``.

    ``file_columns`` identify the source file when the entries come from multiple files.
    """
    value_columns = [
        name for name in entries.columns if name not in ("report_name", *file_columns)
    ]
    return (
        entries.filter(is_non_empty("report_name"))
        .groupBy(*file_columns, "report_name")
        .agg(
            F.max_by(F.struct(*value_columns), "pos").alias("live"),
            F.count("*").alias("entry_count"),
        )
        .select(*file_columns, "report_name", "live.*", "entry_count")
    )


def get_latest_definitions(files: DataFrame) -> DataFrame:
    """Return the active definitions in each team's latest valid file, without parsing older files."""
    latest_files = (
        files.filter(is_valid_file())
        .groupBy("team")
        .agg(F.max(F.struct("uploaded_at", "file_id"))["file_id"].alias("file_id"))
    )
    return get_active_definitions(
        _explode_entries(files.join(latest_files, "file_id", "left_semi")),
        "team",
        "file_id",
    )


def definition_changes(files: DataFrame) -> DataFrame:
    """Return the reports each valid upload added, removed or changed since the team's previous one."""
    uploads = files.filter(is_valid_file()).drop("content")
    newest_first = [
        F.bitwise_not(F.unix_micros("uploaded_at")),
        F.bitwise_not("file_id"),
    ]
    successors = forward_fill(
        materialize(uploads, "uploads"),
        ["team"],
        newest_first,
        "file_id",
        "next_file_id",
    )
    entries = _explode_entries(
        files.join(successors.select("file_id", "next_file_id"), "file_id")
    )

    # Each entry is the new version in its own upload's diff and the old version in the next one's.
    versions = entries.filter(is_non_empty("report_name")).select(
        "team",
        "report_name",
        "pos",
        F.struct(*DEFINITION.names).alias("entry"),
        F.posexplode(F.array_compact(F.array("file_id", "next_file_id"))).alias(
            "side", "file_id"
        ),
    )
    compared = versions.groupBy("team", "file_id", "report_name").agg(
        F.max_by("entry", F.when(F.col("side") == 0, F.col("pos"))).alias("new"),
        F.max_by("entry", F.when(F.col("side") == 1, F.col("pos"))).alias("old"),
    )
    new, old = F.col("new"), F.col("old")
    change = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = (
        F.when(~new[name].eqNullSafe(old[name]), name)
        for name in sorted(DEFINITION.names)
    )
    return compared.filter(~new.eqNullSafe(old)).select(
        "team",
        "file_id",
        "report_name",
        change.alias("change"),
        F.when(change == "changed", F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )


def attach_definitions(
    candidates: DataFrame, active_definitions: DataFrame
) -> DataFrame:
    """Left-join each candidate to its active ``definition`` and extract the delivery settings.

    Missing, null and empty settings fall back to their defaults.
    """
    definition_lookup = active_definitions.select(
        "report_name", F.struct(*DEFINITION.names).alias("definition")
    )
    definition = F.col("definition")
    joined = LookupTable(definition_lookup, "report_name").attach_to(candidates, "id")
    return joined.withColumns(
        {
            "export_format": F.lower(
                default_if_empty(definition["export_format"], "csv")
            ),
            "widget_title": default_if_empty(
                definition["widget_title"], F.col("report_name")
            ),
            "filters": default_if_empty(definition["filters"], ""),
            "dashboard": default_if_empty(definition["dashboard"], ""),
            "notify": F.coalesce(definition["notify"], F.array()),
            "certify": F.coalesce(definition["certify"], F.lit(False)),
        }
    )


def _explode_entries(valid_files: DataFrame) -> DataFrame:
    metadata_columns = [name for name in valid_files.columns if name != "content"]
    parsed = F.from_json("content", ArrayType(DEFINITION), STRICT_JSON_OPTIONS)
    exploded = valid_files.select(
        *metadata_columns, F.posexplode(parsed).alias("pos", "entry")
    )
    return exploded.select(*metadata_columns, "pos", "entry.*")
