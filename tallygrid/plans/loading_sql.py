"""DuckDB reference SQL for the load, copy and export queries."""

from tallygrid.plans.operands_sql import SQUARE
from tallygrid.sources.tables import PASSENGER_FIELDS

_CSV = r"""
split AS (
    SELECT file_id, record_no,
           record_no = min(record_no) OVER (PARTITION BY file_id) AS is_header,
           regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS sound,
           [CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS cells
    FROM passenger_csv),
records AS (
    SELECT r.file_id, r.record_no, r.cells, h.cells AS names, r.sound AND h.sound AS sound
    FROM split r JOIN split h ON h.file_id = r.file_id AND h.is_header AND NOT r.is_header),
members AS (
    SELECT file_id, record_no, lower(names[place]) AS field, arg_max(cells[place], place) AS val
    FROM (SELECT *, unnest(range(1, least(len(cells), len(names)) + 1)) AS place FROM records)
    GROUP BY ALL),
judged AS (
    SELECT r.file_id, r.record_no, m.val AS id,
           CASE WHEN NOT sound THEN 'malformed' WHEN len(cells) > len(names) THEN 'too_long'
                WHEN coalesce(m.val, '') = '' THEN 'no_id' END AS flaw
    FROM records r LEFT JOIN members m
      ON m.file_id = r.file_id AND m.record_no = r.record_no AND m.field = 'passengerid'),
classed AS (
    SELECT *, coalesce(flaw, CASE row_number() OVER (PARTITION BY id, flaw ORDER BY file_id DESC, record_no DESC)
                             WHEN 1 THEN 'loaded' ELSE 'replaced' END) AS class
    FROM judged),
loaded AS (SELECT id, field, val FROM classed JOIN members USING (file_id, record_no) WHERE class = 'loaded')
"""

LOAD_PASSENGER_CSV = f"""
WITH {_CSV}
SELECT id AS passengerid, {", ".join(f"max(val) FILTER (field = '{name}') AS {name}" for name in PASSENGER_FIELDS)}
FROM loaded GROUP BY id
"""

LOAD_AND_PROFILE = f"""
WITH {_CSV}
SELECT (row_number() OVER (ORDER BY count DESC, field, val))::INTEGER AS position, *
FROM (SELECT field, val, count(*) AS count FROM loaded GROUP BY ALL HAVING count(*) > 1)
QUALIFY position <= 10
"""

CSV_LOAD_AUDIT = f"""
WITH {_CSV}
SELECT file_id, count(class) AS records,
       count(*) FILTER (class = 'malformed') AS malformed, count(*) FILTER (class = 'too_long') AS too_long,
       count(*) FILTER (class = 'no_id') AS no_id, count(*) FILTER (class = 'replaced') AS replaced,
       count(*) FILTER (class = 'loaded') AS loaded
FROM (SELECT DISTINCT file_id FROM passenger_csv) LEFT JOIN classed USING (file_id)
GROUP BY file_id
"""

COPY_COLLECTION = "SELECT * FROM passengers"

BULK_EXPORT_MATRIX = f"""
WITH {SQUARE}
SELECT row_no || '-' || col_no AS cell_id,
       '{{"index":{{"_index":"matrix-a","_type":"elem","_id":"' || cell_id || '"}}}}' AS action_line,
       '{{"row":' || row_no || ',"col":' || col_no || ',"val":' || val || '}}' AS body_line
FROM a
"""
