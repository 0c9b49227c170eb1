"""Queries for the SQL and report approval stages: review queues, previews and decisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.operators import publishing, reviews
from tallygate.operators.equivalence import check_sql_equivalence
from tallygate.operators.previews import preview_pending_sql, preview_pending_views
from tallygate.operators.report_sql import ReportSession
from tallygate.plans import authoring
from tallygate.plans.reading import review_drafts
from tallygate.plans.views import create_drafted_views, report_session
from tallygate.queries.inputs import (
    BASE_URL,
    read_gold,
    read_active_definitions,
    create_scratch_warehouse,
)
from tallygate.queries.shared_sql import LINKS_CTE
from tallygate.schemas import REPORT_STAGE, SQL_STAGE
from tallygate.sources.datasets import read_table
from tallygate.sources.file_store import TableBackedFileStore

_DECISIONS_CTE = """
decisions AS (
    SELECT stage, id, status, decided_at, coalesce(nullif(reviewed_by, ''), 'approver') AS approver
    FROM review_decisions WHERE status IN ('APPROVED', 'REJECTED')
    WINDOW presses AS (PARTITION BY stage, id ORDER BY decided_at, status DESC, approver)
    QUALIFY row_number() OVER presses = 1
)"""


def pending_sql_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SQL candidates pending review, ranked oldest first."""
    return reviews.pending_sql_queue(read_table(spark, data_dir, "sql_candidates"))


PENDING_SQL_QUEUE_SQL = """
SELECT row_number() OVER (ORDER BY created_at, id) AS queue_position,
       id, report_name, prompt, generated_sql, status, notes, created_at
FROM sql_candidates WHERE status = 'PENDING'
"""


def pending_report_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drafts pending business review, ranking never-published drafts first."""
    return reviews.build_report_review_queue(
        read_table(spark, data_dir, "report_candidates")
    )


PENDING_REPORT_QUEUE_SQL = """
SELECT row_number() OVER (ORDER BY published_at NULLS FIRST, id) AS queue_position,
       id, report_name, view_name, filters, report_owner, status, export_format,
       report_url AS draft_paths, published_at
FROM report_candidates WHERE status = 'ready_for_business'
"""


def preview_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each pending query against gold and return its status, columns and row count."""
    session = ReportSession.over(read_gold(spark, data_dir))
    previews = preview_pending_sql(
        read_table(spark, data_dir, "sql_candidates"), session
    )
    stored_previews_df = authoring.store_previews(
        create_scratch_warehouse(spark), SQL_STAGE, previews
    )
    return stored_previews_df.select("id", *_preview_summary_columns())


def preview_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each pending draft's view and return its status, columns and row count."""
    reports_df = read_table(spark, data_dir, "report_candidates")
    warehouse = create_scratch_warehouse(spark, gold=read_gold(spark, data_dir))
    session = report_session(warehouse)
    create_drafted_views(session, reports_df)
    previews = preview_pending_views(reports_df, session)
    stored_previews_df = authoring.store_previews(warehouse, REPORT_STAGE, previews)
    return stored_previews_df.select("id", "view_name", *_preview_summary_columns())


def draft_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name and absolute URL of each draft file pending review."""
    return publishing.draft_links(
        read_table(spark, data_dir, "report_candidates"), BASE_URL
    )


DRAFT_LINKS_SQL = f"""
WITH {LINKS_CTE}
SELECT id, pos, string_split(src, '/')[-1] AS file_name, '{BASE_URL}/files/' || src AS url
FROM links WHERE status = 'ready_for_business'
"""


def draft_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending draft's URL and row diff counts against the last published file."""
    reports_df = read_table(spark, data_dir, "report_candidates")
    file_store = TableBackedFileStore(read_table(spark, data_dir, "stored_files"))
    warehouse = create_scratch_warehouse(spark, report_candidates=reports_df)
    return review_drafts(warehouse, BASE_URL, key_fields=2, files=file_store)


DRAFT_CHANGES_SQL = rf"""
WITH {LINKS_CTE},
filed AS (
    SELECT * FROM report_candidates JOIN (
        SELECT id, arg_min(src, pos) AS path FROM links
        WHERE src LIKE '%.csv' AND src IN (SELECT path FROM stored_files) GROUP BY id
    ) USING (id)
),
drafts AS (
    SELECT d.id, d.report_name, d.path, p.id AS published_id, p.path AS published_path
    FROM filed d LEFT JOIN filed p
      ON p.status = 'published' AND p.report_name = d.report_name AND p.published_at <= d.created_at
    WHERE d.status = 'ready_for_business'
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY p.published_at DESC, p.id DESC) = 1
),
lines AS (
    SELECT path, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT path, string_split(decode(content, 'replace'), chr(10)) AS texts FROM stored_files)
),
records AS (
    SELECT *, row_number() OVER (PARTITION BY path, key ORDER BY line_no) AS turn
    FROM (SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                     FOR field IN regexp_extract_all(line || ',,', '("(?:[^"]|"")*"|[^,]*),', 1)[:2]
                    ] AS key
          FROM lines WHERE line_no > 1 AND line <> '')
),
pairs AS (
    SELECT id, o.line AS old_line, n.line AS new_line
    FROM (SELECT id, r.* FROM drafts d JOIN records r ON r.path = d.published_path) o
    FULL JOIN (SELECT id, r.* FROM drafts d JOIN records r ON r.path = d.path) n
    USING (id, key, turn)
)
SELECT id, report_name, '{BASE_URL}/files/' || path AS draft_url, published_id,
       count(new_line) FILTER (old_line IS NULL) AS rows_added,
       count(old_line) FILTER (new_line IS NULL) AS rows_removed,
       count(*) FILTER (old_line <> new_line) AS rows_changed,
       count(*) FILTER (old_line = new_line) AS rows_same
FROM drafts LEFT JOIN pairs USING (id) GROUP BY ALL
"""


def sql_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pending query differs from the last approved query for its report."""
    return reviews.sql_drift(read_table(spark, data_dir, "sql_candidates"))


SQL_DRIFT_SQL = r"""
WITH complete AS (
    SELECT *, trim(regexp_replace(generated_sql, '[\s\v]+', ' ', 'g'), ' ') AS text
    FROM sql_candidates WHERE report_name <> '' AND generated_sql <> ''
)
SELECT p.id, p.report_name, a.id AS approved_id,
       CASE WHEN a.id IS NULL THEN 'first' WHEN a.text = p.text THEN 'same'
            ELSE 'changed' END AS verdict
FROM (FROM complete WHERE status = 'PENDING') p
ASOF LEFT JOIN (
    FROM complete WHERE status = 'APPROVED' AND reviewed_at IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY report_name, reviewed_at)
) a ON a.report_name = p.report_name AND a.reviewed_at <= p.created_at
"""


def sql_matches_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pending query returns the same results as its definition's template."""
    pending_df = read_table(spark, data_dir, "sql_candidates").filter(
        reviews.SQL_REVIEW.is_waiting()
    )
    session = ReportSession.over(read_gold(spark, data_dir))
    return check_sql_equivalence(
        pending_df, read_active_definitions(spark, data_dir), session
    )


def review_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the recorded review decisions and return the updated SQL candidates table."""
    candidates_df = read_table(spark, data_dir, "sql_candidates")
    warehouse = create_scratch_warehouse(spark, sql_candidates=candidates_df)
    authoring.review_sql(warehouse, read_table(spark, data_dir, "review_decisions"))
    return warehouse.sql_candidates.read()


REVIEW_SQL_SQL = f"""
WITH {_DECISIONS_CTE}
SELECT c.* REPLACE (coalesce(d.status, c.status) AS status,
                    coalesce(d.decided_at, c.reviewed_at) AS reviewed_at)
FROM sql_candidates c
LEFT JOIN decisions d ON d.id = c.id AND d.stage = 'sql' AND c.status = 'PENDING'
"""


def review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the recorded review decisions and return the updated report candidates table."""
    reports_df = read_table(spark, data_dir, "report_candidates")
    warehouse = create_scratch_warehouse(spark, report_candidates=reports_df)
    authoring.review_report(warehouse, read_table(spark, data_dir, "review_decisions"))
    return warehouse.report_candidates.read()


REVIEW_REPORT_SQL = f"""
WITH {_DECISIONS_CTE}
SELECT r.* REPLACE (coalesce(d.status, r.status) AS status,
                    coalesce(d.decided_at, r.reviewed_at) AS reviewed_at,
                    coalesce(d.approver, r.reviewed_by) AS reviewed_by)
FROM report_candidates r
LEFT JOIN decisions d ON d.id = r.id AND d.stage = 'report' AND r.status = 'ready_for_business'
"""


def _preview_summary_columns() -> list[Column]:
    return [
        F.col("error").isNull().alias("ok"),
        F.lower(F.array_join("columns", ",")).alias("column_names"),
        F.array_size("rows").alias("preview_rows"),
    ]
