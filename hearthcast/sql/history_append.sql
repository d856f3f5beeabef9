-- Each stored sensor's newest batch day, unless that day is stored: the rows appended.
WITH states AS (
    SELECT site_id, entity_id, state, last_changed, last_updated, attributes,
           min(landed_at) AS first_landed_at
    FROM state_changes
    GROUP BY ALL
), cat AS (
    SELECT DISTINCT site_id, entity_id, data_col, kind FROM sensor_catalog WHERE role = 'input'
), decoded AS (
    SELECT s.site_id, c.data_col, s.entity_id, s.last_updated, s.first_landed_at,
           CASE WHEN regexp_full_match(s.last_changed,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(s.last_changed AS TIMESTAMPTZ) END AS tstz,
           CASE WHEN c.kind = 'numeric' AND regexp_full_match(s.state, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(regexp_replace(s.state, '^\s+|\s+$', '', 'g') AS DOUBLE)
                WHEN c.kind = 'binary' AND s.state = 'on' THEN 1.0
                WHEN c.kind = 'binary' AND s.state = 'off' THEN 0.0 END AS value
    FROM states s JOIN cat c USING (site_id, entity_id)
), readings AS (
    SELECT d.site_id, d.data_col, d.entity_id, timezone('UTC', d.tstz) AS ts, d.value,
           CAST(timezone(coalesce(z.tz, 'Europe/Brussels'), d.tstz) AS DATE) AS day,
           coalesce(z.tz, 'Europe/Brussels') AS zone, d.tstz, d.last_updated,
           timezone('UTC', d.first_landed_at) AS first_landed_at
    FROM decoded d LEFT JOIN sites z USING (site_id)
    WHERE d.tstz IS NOT NULL AND d.value IS NOT NULL
), api_parsed AS (
    SELECT response_id, site_id, CAST(body AS JSON) AS j
    FROM state_responses WHERE status = 200 AND json_valid(body)
), api_firsts AS (
    SELECT site_id, j -> 0 AS first FROM api_parsed WHERE json_type(j) = 'ARRAY' AND json_type(j -> 0) = 'ARRAY'
), api_objects AS (
    SELECT DISTINCT site_id, first -> i ->> 'entity_id' AS entity_id, first -> i ->> 'state' AS state,
           first -> i ->> 'last_changed' AS last_changed, first -> i ->> 'last_updated' AS last_updated
    FROM (SELECT *, unnest(range(CAST(json_array_length(first) AS BIGINT))) AS i FROM api_firsts)
), api_decoded AS (
    SELECT o.site_id, c.data_col, o.entity_id,
           CASE WHEN regexp_full_match(o.last_changed,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(o.last_changed AS TIMESTAMPTZ) END AS tstz,
           CASE WHEN c.kind = 'numeric' AND regexp_full_match(o.state, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(regexp_replace(o.state, '^\s+|\s+$', '', 'g') AS DOUBLE)
                WHEN c.kind = 'binary' AND o.state = 'on' THEN 1.0
                WHEN c.kind = 'binary' AND o.state = 'off' THEN 0.0 END AS value
    FROM api_objects o JOIN cat c USING (site_id, entity_id)
), unused_site_readings AS (
    SELECT r.site_id, r.data_col, r.ts, r.value, r.zone, r.tstz FROM readings r
    JOIN sites s USING (site_id) WHERE s.connector = 'export'
    UNION ALL
    SELECT d.site_id, d.data_col, timezone('UTC', d.tstz), d.value, coalesce(s.tz, 'Europe/Brussels'), d.tstz
    FROM api_decoded d JOIN sites s USING (site_id)
    WHERE s.connector = 'api' AND d.tstz IS NOT NULL AND d.value IS NOT NULL
), zones_h AS (
    SELECT site_id, coalesce(tz, 'Europe/Brussels') AS zone FROM sites
), stored AS (
    SELECT h.site_id, h.data_col,
           CASE WHEN regexp_full_match(h.datetime,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(h.datetime AS TIMESTAMPTZ) END AS tstz
    FROM sensor_history h
), stored_days AS (
    SELECT DISTINCT s.site_id, s.data_col, CAST(timezone(coalesce(z.zone, 'Europe/Brussels'), s.tstz) AS DATE) AS day
    FROM stored s LEFT JOIN zones_h z USING (site_id) WHERE s.tstz IS NOT NULL
), all_readings AS (
    SELECT r.site_id, r.data_col, r.entity_id, r.ts, r.value, r.day FROM readings r
    JOIN sites s USING (site_id) WHERE s.connector = 'export'
    UNION ALL
    SELECT d.site_id, d.data_col, d.entity_id, timezone('UTC', d.tstz), d.value,
           CAST(timezone(coalesce(s.tz, 'Europe/Brussels'), d.tstz) AS DATE)
    FROM api_decoded d JOIN sites s USING (site_id)
    WHERE s.connector = 'api' AND d.tstz IS NOT NULL AND d.value IS NOT NULL
), batch AS (
    SELECT * FROM all_readings WHERE day BETWEEN DATE '2025-04-05' AND DATE '2025-04-12'
)
SELECT site_id, data_col, ts, value, day FROM batch b
WHERE EXISTS (SELECT 1 FROM sensor_history h WHERE h.site_id = b.site_id AND h.data_col = b.data_col)
  AND day = (SELECT max(day) FROM batch x WHERE x.site_id = b.site_id AND x.data_col = b.data_col)
  AND NOT EXISTS (SELECT 1 FROM stored_days s WHERE s.site_id = b.site_id AND s.data_col = b.data_col AND s.day = b.day)
