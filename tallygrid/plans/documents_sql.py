"""DuckDB reference SQL for the keyed read and write queries."""

from tallygrid.sources.tables import PASSENGER_FIELDS

_FIELDS = ", ".join(PASSENGER_FIELDS)

WRITES = f"""
writes AS (
    SELECT seq, op, passengerid, body,
           coalesce(passengerid <> '' AND body IS NOT NULL AND op IN ('index', 'update'), FALSE) AS usable,
           {", ".join(f"body ->> '{name}' AS {name}" for name in PASSENGER_FIELDS)}
    FROM (SELECT DISTINCT seq, op, passengerid,
                 CASE WHEN json_type(try_cast(body_json AS JSON)) = 'OBJECT' THEN body_json END AS body
          FROM passenger_writes)),
last_whole AS (
    SELECT * FROM writes WHERE usable AND op = 'index' QUALIFY seq = max(seq) OVER (PARTITION BY passengerid)),
upserted AS (
    SELECT * FROM passengers ANTI JOIN last_whole USING (passengerid)
    UNION ALL SELECT passengerid, {_FIELDS} FROM last_whole),
later_updates AS (
    SELECT u.passengerid, max(u.seq) AS seq,
           {", ".join(f"arg_max(u.{name}, u.seq) AS {name}" for name in PASSENGER_FIELDS)}
    FROM writes u LEFT JOIN last_whole w USING (passengerid)
    WHERE u.usable AND u.op = 'update' AND coalesce(u.seq > w.seq, TRUE)
    GROUP BY u.passengerid),
replayed AS (
    SELECT passengerid, {", ".join(f"coalesce(u.{name}, d.{name}) AS {name}" for name in PASSENGER_FIELDS)}
    FROM upserted d LEFT JOIN later_updates u USING (passengerid))
"""

UPSERT_PASSENGERS = f"WITH {WRITES} SELECT * FROM upserted"

REPLAY_PASSENGER_WRITES = f"WITH {WRITES} SELECT * FROM replayed"

WRITE_OUTCOMES = f"""
WITH {WRITES},
seen AS (
    SELECT seq, op, passengerid, usable, passengerid IN (SELECT passengerid FROM passengers) AS is_stored,
           count(*) FILTER (usable AND op = 'index') OVER (
               PARTITION BY passengerid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS made
    FROM writes),
answered AS (
    SELECT *, CASE WHEN NOT usable THEN 'rejected'
                   WHEN op = 'index' THEN IF(is_stored OR made, 'replaced', 'created')
                   ELSE IF(is_stored OR made, 'updated', 'missing') END AS outcome,
           outcome IN ('created', 'replaced', 'updated') AS applied
    FROM seen)
SELECT seq, passengerid, outcome,
       CASE WHEN applied THEN is_stored::BIGINT + count(*) FILTER (applied) OVER (PARTITION BY passengerid ORDER BY seq)
       END AS doc_version
FROM answered
"""

LOOKUP_PASSENGERS = f"""
SELECT w.passengerid, p.passengerid IS NOT NULL AS found, {_FIELDS}
FROM (SELECT DISTINCT passengerid FROM passenger_writes WHERE passengerid IS NOT NULL) w
LEFT JOIN passengers p ON p.passengerid = w.passengerid
"""

PEEK_DOCUMENTS = "SELECT *, count(*) OVER () AS total_docs FROM passengers ORDER BY passengerid LIMIT 2"

WRITE_AND_FETCH_DOCUMENTS = f"""
WITH {WRITES},
batched AS (SELECT *, length((row_number() OVER (ORDER BY seq))::VARCHAR)::INTEGER AS batch_no FROM writes),
asked AS (
    SELECT a.batch_no, passengerid, max(w.seq) FILTER (usable AND op = 'index') AS last_index
    FROM (SELECT DISTINCT batch_no, passengerid FROM batched WHERE passengerid <> '') a
    JOIN batched w USING (passengerid) WHERE w.batch_no <= a.batch_no GROUP BY ALL),
members AS (
    SELECT passengerid, batch_no, seq, member.key AS name, member.value ->> '$' AS val
    FROM batched, json_each(body) member WHERE usable
    QUALIFY member.id = max(member.id) OVER (PARTITION BY seq, member.key)
    UNION ALL
    SELECT doc_id, 0, NULL, name, val
    FROM (SELECT passengerid AS doc_id, * FROM passengers) UNPIVOT (val FOR name IN (passengerid, {_FIELDS}))),
current AS (
    SELECT a.batch_no, passengerid, name, first(val ORDER BY seq DESC NULLS LAST) AS val
    FROM asked a JOIN members m USING (passengerid)
    WHERE val IS NOT NULL AND m.batch_no <= a.batch_no AND (last_index IS NULL OR seq >= last_index)
    GROUP BY ALL)
SELECT batch_no, passengerid AS doc_id, last_index IS NOT NULL OR is_stored IS NOT NULL AS found,
       CASE WHEN found THEN coalesce(names, []) END AS fields, CASE WHEN found THEN coalesce(texts, []) END AS vals
FROM asked LEFT JOIN (SELECT passengerid, TRUE AS is_stored FROM passengers) USING (passengerid)
LEFT JOIN (
    SELECT batch_no, passengerid, list(name ORDER BY name) AS names, list(val ORDER BY name) AS texts
    FROM current GROUP BY ALL) USING (batch_no, passengerid)
"""
