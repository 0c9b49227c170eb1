"""Audit queries for the approval workflow and the file store."""

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators import audits
from tallygate.queries.inputs import read_active_definitions
from tallygate.queries.shared_sql import APPROVED_CTE, LINKS_CTE, ACTIVE_DEFINITIONS_CTE
from tallygate.sources.datasets import read_table


def approval_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each report's candidates at every stage of SQL approval and report approval."""
    return audits.approval_funnel(*_read_registries(spark, data_dir))


APPROVAL_FUNNEL_SQL = """
SELECT c.report_name, count(*) AS staged, count(*) FILTER (c.status = 'PENDING') AS sql_pending,
       count(*) FILTER (c.status = 'APPROVED') AS sql_approved,
       count(*) FILTER (c.status = 'REJECTED') AS sql_rejected, count(r.id) AS drafted,
       count(*) FILTER (r.status = 'ready_for_business') AS report_waiting,
       count(*) FILTER (r.status = 'APPROVED') AS report_approved,
       count(*) FILTER (r.status = 'REJECTED') AS report_rejected,
       count(*) FILTER (r.status = 'published') AS published
FROM sql_candidates c LEFT JOIN report_candidates r ON r.id = c.id AND c.status = 'APPROVED'
GROUP BY c.report_name
"""


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog and median wait time of the SQL and report review queues."""
    return audits.review_backlog(*_read_registries(spark, data_dir))


REVIEW_BACKLOG_SQL = """
WITH items AS (
    FROM (SELECT 'sql' AS stage, status = 'PENDING' AS is_open, created_at, reviewed_at
          FROM sql_candidates
          UNION ALL
          SELECT 'report', status = 'ready_for_business', created_at, reviewed_at
          FROM report_candidates)
    WHERE is_open OR reviewed_at >= created_at
),
events AS (
    SELECT stage, epoch_us(created_at) AS micros, NULL AS wait FROM items
    UNION ALL
    SELECT stage, epoch_us(reviewed_at), (epoch_us(reviewed_at) - epoch_us(created_at)) // 1000000
    FROM items WHERE NOT is_open
)
SELECT stage, day, count(*) - count(wait) AS opened, count(wait) AS closed,
       sum(count(*) - 2 * count(wait)) OVER (PARTITION BY stage ORDER BY day)::BIGINT AS waiting,
       quantile_disc(wait, 0.5) AS median_wait_seconds
FROM (SELECT *, make_timestamp(micros)::DATE AS day FROM events) GROUP BY stage, day
"""


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that bypassed an approval, and approved SQL that was never drafted."""
    return audits.audit_registries(*_read_registries(spark, data_dir))


REGISTRY_AUDIT_SQL = """
FROM (
    SELECT id, unnest([
        CASE WHEN c.id IS NULL THEN 'no_sql_candidate' END,
        CASE WHEN r.id = c.id AND c.status <> 'APPROVED' THEN 'sql_not_approved' END,
        CASE WHEN r.id = c.id AND report_sql IS DISTINCT FROM generated_sql THEN 'sql_differs' END,
        CASE WHEN r.status = 'published'
             AND (r.reviewed_at IS NULL OR r.reviewed_at > r.published_at)
             THEN 'published_unreviewed' END,
        CASE WHEN r.id IS NULL AND c.status = 'APPROVED' AND c.report_name <> ''
             AND generated_sql <> '' THEN 'never_drafted' END
    ]) AS finding, c.status AS sql_status, r.status AS report_status
    FROM sql_candidates c FULL JOIN report_candidates r USING (id)
)
WHERE finding IS NOT NULL
"""


def view_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct report names that map to the same view and would overwrite each other."""
    return audits.find_view_name_collisions(
        read_table(spark, data_dir, "sql_candidates")
    )


VIEW_NAME_COLLISIONS_SQL = f"""
WITH {APPROVED_CTE}
SELECT 'vw_' || slug AS view_name, report_name, count(*) AS candidates,
       max(created_at) AS newest_at, count(*) OVER (PARTITION BY slug) - 1 AS rival_names
FROM approved GROUP BY slug, report_name QUALIFY rival_names > 0
"""


def outdated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that were drafted from an outdated definition and need to be redrafted."""
    reports = read_table(spark, data_dir, "report_candidates")
    return audits.find_outdated_reports(
        reports, read_active_definitions(spark, data_dir)
    )


OUTDATED_REPORTS_SQL = f"""
WITH {ACTIVE_DEFINITIONS_CTE}
SELECT id, report_name, status, concat_ws(',',
    if(r.certify = coalesce(d.certify, false), NULL, 'certify'),
    if(r.dashboard = coalesce(d.dashboard, ''), NULL, 'dashboard'),
    if(r.export_format = ifnull(nullif(lower(d.export_format), ''), 'csv'), NULL, 'export_format'),
    if(r.filters = coalesce(d.filters, ''), NULL, 'filters'),
    if(r.notify IS NOT DISTINCT FROM coalesce(d.notify, []), NULL, 'notify'),
    if(r.widget_title = coalesce(nullif(d.widget_title, ''), report_name), NULL, 'widget_title')
) AS settings
FROM report_candidates r JOIN live d USING (report_name)
WHERE status IN ('ready_for_business', 'APPROVED', 'published') AND settings <> ''
"""


def recipient_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which recipients receive which published reports, for access reviews."""
    return audits.summarize_recipient_access(
        read_table(spark, data_dir, "report_candidates")
    )


RECIPIENT_ACCESS_SQL = """
SELECT lower(trim(address, ' ')) AS recipient, report_name, count(DISTINCT id) AS publications,
       count(DISTINCT id) FILTER (certify IS NOT TRUE) AS uncertified,
       max(published_at) AS last_published_at
FROM (SELECT *, unnest(notify) AS address FROM report_candidates WHERE status = 'published')
WHERE recipient <> '' GROUP BY ALL
"""


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored files that no report links to, and links to missing files. Nothing is deleted."""
    reports = read_table(spark, data_dir, "report_candidates")
    return audits.find_orphan_files(
        reports, read_table(spark, data_dir, "stored_files")
    )


ORPHAN_FILES_SQL = f"""
WITH {LINKS_CTE}
SELECT path, 'orphan' AS problem, 0 AS report_count, octet_length(content) AS size_bytes,
       modified_at
FROM stored_files ANTI JOIN links ON src = path
UNION ALL
SELECT src, 'dead_link', count(DISTINCT id), NULL, NULL
FROM links ANTI JOIN stored_files ON src = path GROUP BY src
"""


def _read_registries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("sql_candidates", "report_candidates")
    ]
