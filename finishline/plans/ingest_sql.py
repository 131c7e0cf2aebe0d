"""DuckDB reference queries for the jobs in ``ingest`` that read uncompressed CSV logs."""

from finishline.plans.shared_sql import expand_template
from finishline.schema import LOG_NUMBERS

_FIELD = '(?:"(?:[^"]|"")*"|[^,"][^,]*|)'
_NUMBER = "try_cast(regexp_extract(fields[list_position(names, '#')], '^[0-9]{1,18}$') AS BIGINT) AS #"

PARSED_FILES = rf"""
WITH split AS (
    SELECT delivery_id,
        string_split_regex(regexp_replace(coalesce(content, ''), '^\x{{FEFF}}', ''), '\r?\n|\r$') AS lines
    FROM log_files
), fields AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD}(?:,{_FIELD})*') AND len(string_split(line, '"')) % 2 = 1
        THEN [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line || ',', '({_FIELD}),', 1)]
        END AS fields
    FROM (SELECT delivery_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
), headers AS (
    SELECT delivery_id, fields AS names, CASE WHEN list_has_all(fields, {list(LOG_NUMBERS)}) THEN
        CASE WHEN 'action' IN fields THEN 'event' WHEN 'submission_status' IN fields THEN 'submission' END END AS log
    FROM fields WHERE line_no = 1
), body AS (
    SELECT delivery_id, log,
        {expand_template(_NUMBER, LOG_NUMBERS)},
        nullif(fields[list_position(names, if(log = 'event', 'action', 'submission_status'))], '') AS action,
        len(fields) = len(names) AS complete
    FROM fields JOIN headers USING (delivery_id) WHERE line_no > 1 AND line <> ''
), good AS (
    SELECT * EXCLUDE (complete) FROM body
    WHERE complete AND log IS NOT NULL AND user_id IS NOT NULL AND step_id IS NOT NULL AND timestamp IS NOT NULL
)"""

READ_LOG_FILES = f"{PARSED_FILES} SELECT * FROM good"

LOG_DELIVERY_AUDIT = f"""{PARSED_FILES}
SELECT delivery_id, file_name,
    CASE WHEN coalesce(content, '') = '' THEN 'empty' WHEN log IS NULL THEN 'bad_header' ELSE 'ok' END AS status, log,
    coalesce(loaded, 0) AS good_lines, coalesce(lines, 0) - good_lines AS bad_lines,
    row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) > 1 AS superseded
FROM log_files JOIN headers USING (delivery_id)
LEFT JOIN (SELECT delivery_id, count(*) AS loaded FROM good GROUP BY ALL) USING (delivery_id)
LEFT JOIN (SELECT delivery_id, count(*) AS lines FROM body GROUP BY ALL) USING (delivery_id)"""
