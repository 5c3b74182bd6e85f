"""Reference SQL (DuckDB dialect) for ticket jobs that do not depend on normalised text."""

INGEST_CTE = """
WITH ing AS (
  SELECT request_seq, coalesce(ticket_id, 'unknown') AS ticket_id, submitted_at, client_id,
    coalesce(description, '') AS description, coalesce("text", '') AS "text",
    coalesce(has_screenshot, false) AS has_screenshot, screenshot_path, category,
    CASE WHEN description IS NOT NULL AND description <> '' THEN description ELSE coalesce("text", '') END
      AS source_text
  FROM tickets
), ing2 AS (
  SELECT *, regexp_matches(source_text, '[^\\t\\n\\x0B\\x0C\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]')
    AS accepted FROM ing
)"""

TICKET_INGEST_SQL = INGEST_CTE + """
SELECT *, CASE WHEN NOT accepted THEN 'empty ticket text' END AS rejected_reason FROM ing2"""

TICKET_VALIDATE_SQL = INGEST_CTE + """
SELECT request_seq, accepted, CASE WHEN NOT accepted THEN 'empty ticket text' END AS reason FROM ing2"""

TICKET_TEXT_SOURCE_SQL = INGEST_CTE + " SELECT request_seq, source_text FROM ing2"

ORDERED_SPLIT_SQL = INGEST_CTE + """
, lab AS (SELECT request_seq, row_number() OVER (ORDER BY request_seq) AS r, count(*) OVER () AS n
          FROM ing2 WHERE accepted AND category IS NOT NULL)
SELECT request_seq, CASE WHEN r <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM lab"""
