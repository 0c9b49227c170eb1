"""Common table expressions (CTEs) shared by the SQL statements of several queries."""

GOLD_CTE = """
gold AS (
    SELECT * EXCLUDE (nameorig, namedest), type AS accounttype,
           DATE '2020-01-01' + step // 24 AS date, CAST(isfraud = 1 AS INT) AS fraud_flag
    FROM payments
)"""

ACTIVE_DEFINITIONS_CTE = """
live AS (
    SELECT * FROM report_definitions WHERE report_name <> ''
    QUALIFY pos = max(pos) OVER (PARTITION BY report_name)
)"""

APPROVED_CTE = f"""{ACTIVE_DEFINITIONS_CTE},
approved AS (
    SELECT c.id, c.report_name, c.created_at, d.* EXCLUDE (report_name),
           translate(lower(c.report_name), '- /', '___') AS slug,
           lower(coalesce(nullif(d.export_format, ''), 'csv')) AS format
    FROM sql_candidates c LEFT JOIN live d ON d.report_name = c.report_name
    WHERE c.status = 'APPROVED' AND c.report_name <> '' AND c.generated_sql <> ''
)"""

LINKS_CTE = r"""
link_lists AS (
    SELECT id, status, CASE
        WHEN report_url NOT LIKE '[%' THEN [report_url]
        WHEN regexp_full_match(
            report_url, '\[\s*(''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*\s*\]\s*')
        THEN [item[2:-2] FOR item IN regexp_extract_all(report_url, '''[^'']*''|"[^"]*"')]
    END AS items
    FROM report_candidates
),
links AS (
    SELECT id, status, CAST(pos AS INT) AS pos,
           regexp_replace(regexp_replace(trim(link, ' '), '^https?://[^/]*', ''),
                          '^(store:/|/files/|/+)', '') AS src,
           regexp_replace(src, '^(.*)_DRAFT\.([^/]*)$', '\1.\2') AS dst
    FROM (SELECT id, status, unnest(items) AS link, generate_subscripts(items, 1) - 1 AS pos
          FROM link_lists)
    WHERE trim(link, ' ') <> ''
)"""

VALIDATED_LINES_CTE = r"""
split_lines AS (
    SELECT file_name, line_no, line,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM payment_lines
),
data_lines AS (
    SELECT d.*, h.fields AS names, d.line = h.line AS is_header,
           len(d.fields) = len(h.fields) AS fits
    FROM split_lines d JOIN split_lines h ON h.file_name = d.file_name AND h.line_no = 1
    WHERE d.line_no > 1 AND d.line <> ''
),
cells AS (
    SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AS is_whole,
           regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number
    FROM (SELECT file_name, line_no, line, is_header, fits, generate_subscripts(names, 1) AS place,
                 lower(unnest(names)) AS name, nullif(unnest(fields), '') AS value
          FROM data_lines)
),
checked_lines AS (
    SELECT file_name, line_no, line, is_header, fits,
           map_from_entries(list((name, value)) FILTER (name IS NOT NULL)) AS named,
           arg_min(name, place) FILTER (CASE
               WHEN name IN ('step', 'isfraud', 'isflaggedfraud')
               THEN value IS NOT NULL AND NOT (is_whole AND try_cast(value AS INT) IS NOT NULL)
               WHEN name = 'amount' OR name LIKE '%balance%' THEN NOT is_number END) AS unreadable
    FROM cells GROUP BY ALL
),
good_lines AS (
    SELECT try_cast(named['step'] AS INT) AS step, named['type'] AS type,
           try_cast(named['amount'] AS DOUBLE) AS amount,
           try_cast(named['isfraud'] AS INT) AS isfraud,
           try_cast(named['oldbalanceorg'] AS DOUBLE) AS oldbalanceorg,
           try_cast(named['newbalanceorig'] AS DOUBLE) AS newbalanceorig,
           try_cast(named['oldbalancedest'] AS DOUBLE) AS oldbalancedest,
           try_cast(named['newbalancedest'] AS DOUBLE) AS newbalancedest,
           named['nameorig'] AS nameorig, named['namedest'] AS namedest,
           try_cast(named['isflaggedfraud'] AS INT) AS isflaggedfraud
    FROM checked_lines WHERE fits AND unreadable IS NULL
)"""
