"""How files and notices are read, restated as plain DuckDB SQL for the tests to compare."""

from tillhouse.feeds import FEEDS
from tillhouse.operators.sql import as_utc

_FIELDS_SQL = r"""list_transform(
    regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
    lambda f: nullif(if(f LIKE '"%"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), ''))"""

_FEED_LAYOUTS_SQL = ", ".join(
    f"('{feed.name}', {list(feed.columns)}, {feed.header_columns})" for feed in FEEDS
)

PARSED_FILES_SQL = f"""
WITH split AS (
    SELECT file_path, arrived_at, split_part(file_path, '/', 1) AS feed,
           list_transform(
               list_filter(regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n'),
                           lambda line: replace(line, ' ', '') <> ''),
               lambda line: {_FIELDS_SQL}) AS lines
    FROM landing_files)
SELECT file_path, arrived_at, feed, lines[1] AS header, lines[2:] AS data,
       CASE WHEN file_path NOT LIKE '%.csv' THEN 'not_csv'
            WHEN usual IS NULL THEN 'unknown_feed'
            WHEN len(lines) = 0 THEN 'empty'
            WHEN NOT list_has_all(lines[1], needed) THEN 'missing_columns'
            WHEN lines[1] IS DISTINCT FROM usual THEN 'drifted'
            ELSE 'ok' END AS verdict
FROM split LEFT JOIN (VALUES {_FEED_LAYOUTS_SQL}) layouts(feed, usual, needed) USING (feed)"""

FILE_CREATED_EVENTS_SQL = f"""
SELECT DISTINCT notice_id, {as_utc("noticed_at")} AS noticed_at, notice ->> '$.object.path' AS file_path
FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS notice FROM arrival_notices)
WHERE (notice ->> '$.action') = 'created' AND json_type(notice, '$.object.path') = 'VARCHAR'"""
