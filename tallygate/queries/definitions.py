"""Queries that parse report definitions and generate SQL from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.text import is_non_empty
from tallygate.operators import authoring, definitions
from tallygate.plans.authoring import stage_report_sql
from tallygate.queries.inputs import (
    RUN_TIME,
    RUN_USER,
    deploy_definitions,
    read_gold,
    create_scratch_warehouse,
)
from tallygate.schemas import DEFINITION, GOLD, GOLD_TABLE
from tallygate.sources.datasets import read_table
from tallygate.sources.definition_files import read_definitions

_ENTRIES_CTE = """
valid_files AS (
    SELECT * FROM definition_files
    WHERE CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY'
               AND list_has_all(['OBJECT'], json_type(content, '$[*]')) END
),
entries AS (
    SELECT team, file_id, CAST(generate_subscripts(parsed, 1) - 1 AS INT) AS pos,
           unnest(parsed) AS entry
    FROM (SELECT *, from_json(try_cast(content AS JSON), '[{
        "report_name": "VARCHAR", "description": "VARCHAR", "natural_language": "VARCHAR",
        "dimensions": ["VARCHAR"], "measures": ["VARCHAR"], "filters": "VARCHAR",
        "export_format": "VARCHAR", "dashboard": "VARCHAR", "widget_title": "VARCHAR",
        "certify": "BOOLEAN", "notify": ["VARCHAR"]}]') AS parsed FROM valid_files)
),
live_entries AS (
    SELECT *, entry.report_name AS report_name, count(*) OVER same_name AS entry_count
    FROM entries WHERE entry.report_name <> ''
    WINDOW same_name AS (PARTITION BY file_id, entry.report_name)
    QUALIFY pos = max(pos) OVER same_name
)"""


def definitions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries of the valid definition files and log invalid files as failures."""
    files = read_table(spark, data_dir, "definition_files")
    invalid_files = definitions.find_invalid_files(files).withColumnRenamed(
        "reason", "error"
    )
    create_scratch_warehouse(spark).record_failures(
        "definitions_scan", invalid_files, "file_id", RUN_TIME
    )
    return definitions.parse_definition_entries(files.select("file_id", "content"))


DEFINITIONS_SCAN_SQL = f"WITH {_ENTRIES_CTE} SELECT file_id, pos, entry.* FROM entries"


def refused_definition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads that are not a JSON array of objects, with their team and rejection reason."""
    return definitions.find_invalid_files(
        read_table(spark, data_dir, "definition_files")
    )


REFUSED_DEFINITION_FILES_SQL = rf"""
WITH {_ENTRIES_CTE}
SELECT file_id, team, uploaded_at,
       CASE regexp_extract(content, '\S') WHEN '' THEN 'empty' WHEN '[' THEN 'malformed_array'
            ELSE 'not_an_array' END AS reason
FROM definition_files ANTI JOIN valid_files USING (file_id)
"""


def latest_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active definition for each team and report name."""
    latest = definitions.get_latest_definitions(
        read_table(spark, data_dir, "definition_files")
    )
    return latest.select(
        "team",
        "report_name",
        "file_id",
        "pos",
        "dimensions",
        "measures",
        "filters",
        "entry_count",
    )


LATEST_DEFINITIONS_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT team, report_name, file_id, pos, entry.dimensions, entry.measures, entry.filters, entry_count
FROM live_entries
WHERE file_id IN (SELECT last(file_id ORDER BY uploaded_at, file_id) FROM valid_files GROUP BY team)
"""


def definition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that each upload added, removed or changed, which need another review."""
    return definitions.definition_changes(
        read_table(spark, data_dir, "definition_files")
    )


_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN n.entry.{name} IS DISTINCT FROM o.entry.{name} THEN '{name}' END"
    for name in sorted(DEFINITION.names)
)
DEFINITION_CHANGES_SQL = f"""
WITH {_ENTRIES_CTE},
uploads AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY team ORDER BY uploaded_at, file_id) AS previous
    FROM valid_files
),
inherited AS (
    SELECT e.team, u.file_id, e.report_name, e.entry
    FROM uploads u JOIN live_entries e ON e.file_id = u.previous
)
SELECT team, file_id, report_name,
       CASE WHEN o.entry IS NULL THEN 'added' WHEN n.entry IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_fields
FROM live_entries n FULL JOIN inherited o USING (team, file_id, report_name)
WHERE n.entry IS DISTINCT FROM o.entry
"""


def fallback_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model prompt and fallback template SQL for every named definition entry."""
    entries = definitions.parse_definition_entries(
        read_table(spark, data_dir, "definition_files")
    )
    named_entries = entries.filter(is_non_empty("report_name"))
    prompts = authoring.build_generation_prompts(named_entries, GOLD_TABLE, GOLD)
    return authoring.add_fallback_sql(prompts, GOLD_TABLE).select(
        "file_id",
        "pos",
        "report_name",
        "prompt",
        "full_prompt",
        F.col("template_sql").alias("sql_text"),
    )


def extract_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SQL from recorded model replies and flag calls that need the fallback SQL."""
    replies = read_table(spark, data_dir, "model_replies")
    return authoring.extract_sql(replies).select("reply_id", "outcome", "sql_text")


EXTRACT_SQL_SQL = r"""
WITH searched AS (
    SELECT reply_id, CASE WHEN error_text IS NULL THEN nullif(reply, '') END AS answer,
           string_split(answer, '```') AS pieces,
           regexp_extract(CASE WHEN len(pieces) > 2 THEN pieces[2] ELSE answer END,
                          '(?is)\b(with|select)\b.*') AS found
    FROM model_replies
)
SELECT reply_id,
       CASE WHEN answer IS NULL THEN 'fallback' WHEN found = '' THEN 'unchanged'
            ELSE 'extracted' END AS outcome,
       CASE WHEN found = '' THEN answer ELSE regexp_replace(found, '[\s\v;]+$', '') END AS sql_text
FROM searched
"""


def model_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reliability and consistency of the model's replies for each report."""
    return authoring.summarize_model_replies(
        read_table(spark, data_dir, "model_replies")
    )


MODEL_REPLY_HEALTH_SQL = rf"""
SELECT report_name, count(*) AS calls, count(*) FILTER (outcome = 'fallback') AS without_reply,
       count(*) FILTER (outcome = 'unchanged') AS without_sql,
       count(*) FILTER (outcome = 'extracted') AS with_sql,
       count(DISTINCT regexp_replace(sql_text, '[\s\v]+', ' ', 'g'))
           FILTER (outcome = 'extracted') AS different_queries
FROM ({EXTRACT_SQL_SQL}) JOIN model_replies USING (reply_id) GROUP BY report_name
"""


def model_sql_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SQL for every uploaded report request using the session's configured model.

    The model receives only the request and the gold schema. If the call fails or
    ``spark.tallygate.model`` is unset, the template SQL is used as a fallback; ``author`` records
    the source. Requests for which neither produces SQL are kept, with the reason in ``error_text``.
    """
    entries = definitions.parse_definition_entries(
        read_table(spark, data_dir, "definition_files")
    )
    generated = authoring.generate_sql(
        entries.filter(is_non_empty("report_name")),
        GOLD_TABLE,
        read_gold(spark, data_dir).schema,
        authoring.load_configured_model(spark),
    )
    return generated.select(
        "file_id",
        "pos",
        "report_name",
        "prompt",
        "generated_sql",
        "author",
        "error_text",
    )


def generate_sql_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage SQL for each deployed definition, replaying recorded replies in place of the model."""
    registry = read_table(spark, data_dir, "sql_candidates")
    return stage_report_sql(
        create_scratch_warehouse(spark, sql_candidates=registry),
        read_definitions(spark, deploy_definitions(spark, data_dir)),
        model=authoring.make_replay_model(read_table(spark, data_dir, "model_replies")),
        user=RUN_USER,
        now=RUN_TIME,
    )
