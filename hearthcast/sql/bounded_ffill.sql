-- The hourly grid with each mean carried into at most two following empty hours.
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
), hourly AS (
    SELECT site_id, data_col,
           make_timestamp(epoch_us(ts) - (epoch_us(timezone(zone, tstz)) % 3600000000)) AS hour,
           avg(value) AS value
    FROM readings
    WHERE data_col IN ('temp_int', 'humid_int')
    GROUP BY ALL
), bounds AS (
    SELECT site_id, data_col, min(hour) AS lo, max(hour) AS hi FROM hourly GROUP BY ALL
), grid AS (
    SELECT b.site_id, b.data_col, g.hour, h.value
    FROM bounds b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS hour) g
    LEFT JOIN hourly h ON h.site_id = b.site_id AND h.data_col = b.data_col AND h.hour = g.hour
)
SELECT site_id, data_col, hour,
       last_value(value IGNORE NULLS) OVER (PARTITION BY site_id, data_col ORDER BY hour
                                           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS value
FROM grid
