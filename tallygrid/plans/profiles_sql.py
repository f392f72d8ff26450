"""DuckDB reference SQL for the profiling queries."""

from tallygrid.plans.documents_sql import WRITES
from tallygrid.sources.tables import PASSENGER_FIELDS, PASSENGER_KEY

_COLUMNS = [PASSENGER_KEY, *PASSENGER_FIELDS]


def build_unpivot_sql(table: str) -> str:
    return f"""
    (SELECT * FROM (SELECT passengerid, pclass, unnest({_COLUMNS}) AS field, unnest([{", ".join(_COLUMNS)}]) AS val
                    FROM {table})
     WHERE val IS NOT NULL)"""


_VALUES = f"""
fields AS (SELECT unnest({_COLUMNS}) AS field),
vals AS {build_unpivot_sql("passengers")},
counts AS (SELECT field, val, count(*) AS count FROM vals GROUP BY ALL)
"""

PROFILE_COLLECTION = f"WITH {_VALUES} SELECT * FROM counts WHERE count > 1"

COUNT_ONE_FIELD = f"WITH {_VALUES} SELECT * FROM counts WHERE field = 'sex'"

REFRESH_PROFILE = f"""
WITH {WRITES}
SELECT field, val, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
FROM (SELECT *, FALSE AS is_new FROM {build_unpivot_sql("passengers")} UNION ALL SELECT *, TRUE FROM {build_unpivot_sql("upserted")})
GROUP BY ALL HAVING old_count <> new_count AND greatest(old_count, new_count) > 1
"""

PROFILE_JSON_DOCUMENTS = f"""
WITH {WRITES}
SELECT member.key AS field, member.value ->> '$' AS val, count(*) AS count
FROM last_whole, json_each(body) member
WHERE member.type <> 'NULL' GROUP BY ALL HAVING count(*) > 1
"""

DISCOVER_FIELDS = f"""
WITH {WRITES}
SELECT member.key AS field, count(*) AS writes, count(*) FILTER (member.type = 'NULL') AS null_writes,
       min(seq) AS first_seq, list_contains({_COLUMNS}, member.key) AS known
FROM writes, json_each(body) member GROUP BY member.key
"""

TOP_VALUES_PER_FIELD = f"""
WITH {_VALUES}
SELECT field, (row_number() OVER (PARTITION BY field ORDER BY count DESC, val))::INTEGER AS position, val, count,
       count / sum(count) OVER (PARTITION BY field) AS share
FROM counts QUALIFY position <= 10 AND count > 1
"""

FIELD_SUMMARY = f"""
WITH {_VALUES}
SELECT field, ((SELECT count(*) FROM passengers) - coalesce(sum(count), 0))::BIGINT AS absent_docs,
       coalesce(sum(count) FILTER (val = ''), 0)::BIGINT AS empty_docs, count(val) AS distinct_values,
       count(*) FILTER (count = 1) AS single_values, max(length(val)) AS max_length,
       count(*) FILTER (count = 1 AND val <> '') = (SELECT count(*) FROM passengers) AS is_key
FROM fields LEFT JOIN counts USING (field) GROUP BY field
"""

NUMERIC_FIELD_SUMMARY = f"""
WITH {_VALUES}
SELECT field, count(number) AS numeric_count, count(*) FILTER (number IS NULL AND val <> '') AS other_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM fields LEFT JOIN (
    SELECT *, CASE WHEN regexp_full_match(val, '-?[0-9]{{1,15}}([.][0-9]+)?') THEN val::DOUBLE END AS number FROM vals
) USING (field) GROUP BY field
"""

PROFILE_BY_CLASS = f"""
WITH {_VALUES}
SELECT *, count / sum(count) OVER (PARTITION BY pclass, field) AS share,
       share / (sum(count) OVER (PARTITION BY field, val) / sum(count) OVER (PARTITION BY field)) AS lift
FROM (SELECT pclass, field, val, count(*) AS count FROM vals
      WHERE pclass IS NOT NULL AND field <> 'pclass' GROUP BY ALL)
QUALIFY count > 1
"""

FIELD_DEPENDENCIES = f"""
WITH {_VALUES},
together AS (
    SELECT x.field AS from_field, y.field AS to_field, x.val, y.val AS other, count(*) AS count
    FROM vals x JOIN vals y USING (passengerid) GROUP BY ALL),
per_value AS (SELECT from_field, to_field, val, sum(count) AS seen, max(count) AS best FROM together GROUP BY ALL)
SELECT f.field AS from_field, t.field AS to_field, coalesce(sum(seen), 0)::BIGINT AS docs,
       coalesce(sum(best), 0)::BIGINT AS agreeing, sum(best) / sum(seen) AS strength
FROM fields f JOIN fields t ON f.field <> t.field AND 'passengerid' NOT IN (f.field, t.field)
LEFT JOIN per_value v ON v.from_field = f.field AND v.to_field = t.field
GROUP BY f.field, t.field
"""

VALUE_SPELLING_VARIANTS = f"""
WITH {_VALUES}
SELECT field, lower(regexp_replace(trim(val, ' '), ' +', ' ', 'g')) AS folded, count(*) AS spellings,
       sum(count)::BIGINT AS docs, first(val ORDER BY count DESC, val) AS usual
FROM counts GROUP BY ALL HAVING count(*) > 1
"""

INFER_FIELD_TYPES = """
WITH texts AS (
    SELECT 'events' AS source, props AS text FROM events
    UNION ALL SELECT 'passenger_writes', body_json FROM (SELECT DISTINCT seq, body_json FROM passenger_writes)),
objects AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, source, text FROM texts WHERE json_type(try_cast(text AS JSON)) = 'OBJECT'),
kinds AS (
    SELECT source, member.key AS field,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT') AND try_cast(member.value::VARCHAR AS BIGINT) IS NOT NULL
                THEN 'INTEGER' ELSE member.type END AS kind
    FROM objects, json_each(text) member QUALIFY member.id = max(member.id) OVER (PARTITION BY doc, member.key))
SELECT source, field, count(*) FILTER (kind <> 'NULL') AS docs, count(*) FILTER (kind = 'VARCHAR') AS string_docs,
       count(*) FILTER (kind = 'INTEGER') AS integer_docs,
       count(*) FILTER (kind IN ('DOUBLE', 'UBIGINT')) AS number_docs,
       count(*) FILTER (kind = 'BOOLEAN') AS boolean_docs, count(*) FILTER (kind IN ('ARRAY', 'OBJECT')) AS nested_docs,
       count(*) FILTER (kind = 'NULL') AS null_docs,
       CASE WHEN docs = 0 THEN 'string' WHEN docs = integer_docs THEN 'bigint'
            WHEN docs = integer_docs + number_docs THEN 'double' WHEN docs = boolean_docs THEN 'boolean'
            ELSE 'string' END AS type
FROM kinds GROUP BY source, field
"""
