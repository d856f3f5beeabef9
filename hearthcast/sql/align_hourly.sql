-- Full outer alignment of outdoor, indoor and next-day hours per site and instant.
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
), filled AS (
    SELECT site_id, data_col, hour,
           last_value(value IGNORE NULLS) OVER (PARTITION BY site_id, data_col ORDER BY hour
                                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS value
    FROM grid
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, kind, start_date, end_date
                                 ORDER BY fetched_at DESC, response_id DESC) AS rk
    FROM weather_responses
), parsed AS (
    SELECT response_id, site_id, kind, CAST(body AS JSON) AS j
    FROM ranked WHERE rk = 1 AND status = 200 AND json_valid(body)
), arrays AS (
    SELECT response_id, site_id, kind, coalesce(j ->> '$.timezone', 'Europe/Brussels') AS zone,
           CAST(j -> '$.hourly.time' AS VARCHAR[]) AS t,
           CAST(j -> '$.hourly.temperature_2m' AS DOUBLE[]) AS te,
           CAST(j -> '$.hourly.relative_humidity_2m' AS DOUBLE[]) AS hu,
           CAST(j -> '$.hourly.sunshine_duration' AS DOUBLE[]) AS su
    FROM parsed
), positions AS (
    SELECT *, unnest(range(len(t))) AS i FROM arrays
    WHERE t IS NOT NULL AND te IS NOT NULL AND hu IS NOT NULL AND su IS NOT NULL
      AND len(t) = len(te) AND len(t) = len(hu) AND len(t) = len(su)
), walls AS (
    SELECT response_id, CAST(i AS INTEGER) AS position, site_id, kind, zone, t[i + 1] AS local_time,
           CASE WHEN regexp_full_match(t[i + 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?')
                THEN TRY_CAST(replace(t[i + 1], 'T', ' ') AS TIMESTAMP) END AS wall,
           te[i + 1] AS temp_ext, hu[i + 1] AS humid_ext, su[i + 1] / 3600.0 AS sunshine_duration
    FROM positions
), guessed AS (
    SELECT *, timezone(zone, wall) AS u FROM walls
), hours AS (
    SELECT response_id, position, site_id, kind, local_time,
           CASE WHEN wall IS NULL THEN NULL
                WHEN timezone(zone, u + INTERVAL 1 HOUR) = wall OR timezone(zone, u - INTERVAL 1 HOUR) = wall THEN NULL
                WHEN timezone(zone, u) <> wall
                THEN make_timestamp(epoch_us(timezone('UTC', u)) - (epoch_us(timezone(zone, u)) % 3600000000))
                ELSE timezone('UTC', u) END AS ts,
           temp_ext, humid_ext, sunshine_duration
    FROM guessed
), zones AS (
    SELECT site_id, coalesce(tz, 'Europe/Brussels') AS zone FROM sites
), timed AS (
    SELECT h.site_id, h.kind, h.ts, h.temp_ext, h.humid_ext, h.sunshine_duration,
           CAST(timezone(coalesce(z.zone, 'Europe/Brussels'), timezone('UTC', h.ts)) AS DATE) AS lday
    FROM hours h LEFT JOIN zones z USING (site_id) WHERE h.ts IS NOT NULL
), used AS (
    SELECT * FROM timed t
    WHERE kind = 'historical'
       OR (kind = 'forecast' AND NOT EXISTS (SELECT 1 FROM timed o WHERE o.kind = 'historical'
                                             AND o.site_id = t.site_id AND o.lday = t.lday))
), firsts AS (
    SELECT site_id, min(lday) AS first_day FROM used GROUP BY site_id
), forecast AS (
    SELECT u.site_id, u.ts - INTERVAL 24 HOUR AS ts, u.temp_ext AS temp_forecast, u.humid_ext AS humid_forecast,
           u.sunshine_duration AS sunshine_duration_forecast
    FROM used u JOIN firsts f USING (site_id) WHERE u.lday <> f.first_day
), observed AS (
    SELECT site_id, ts, temp_ext, humid_ext, sunshine_duration FROM hours WHERE kind = 'historical' AND ts IS NOT NULL
), temp AS (
    SELECT site_id, hour AS ts, value AS temp_int FROM filled WHERE data_col = 'temp_int'
), humid AS (
    SELECT site_id, hour AS ts, value AS humid_int FROM filled WHERE data_col = 'humid_int'
), joined AS (
    SELECT o.site_id, o.ts, o.temp_ext, o.humid_ext, o.sunshine_duration, t.temp_int, h.humid_int,
           f.temp_forecast, f.humid_forecast, f.sunshine_duration_forecast,
           t.temp_int - o.temp_ext AS temp_diff_int_ext, h.humid_int - o.humid_ext AS humid_diff_int_ext
    FROM observed o JOIN temp t USING (site_id, ts) LEFT JOIN humid h USING (site_id, ts)
    LEFT JOIN forecast f USING (site_id, ts)
    WHERE o.temp_ext IS NOT NULL AND t.temp_int IS NOT NULL
), rollup AS (
    SELECT j.site_id, CAST(timezone(coalesce(z.zone, 'Europe/Brussels'), timezone('UTC', j.ts)) AS DATE) AS day,
           avg(temp_ext) AS external_temp_mean,
           min(temp_ext) AS external_temp_min,
           max(temp_ext) AS external_temp_max,
           avg(temp_int) AS internal_temp_mean,
           min(temp_int) AS internal_temp_min,
           max(temp_int) AS internal_temp_max,
           avg(temp_forecast) AS forecast_temp_mean,
           min(temp_forecast) AS forecast_temp_min,
           max(temp_forecast) AS forecast_temp_max,
           avg(humid_ext) AS external_humid_mean,
           min(humid_ext) AS external_humid_min,
           max(humid_ext) AS external_humid_max,
           avg(humid_int) AS internal_humid_mean,
           min(humid_int) AS internal_humid_min,
           max(humid_int) AS internal_humid_max,
           avg(humid_forecast) AS forecast_humid_mean,
           min(humid_forecast) AS forecast_humid_min,
           max(humid_forecast) AS forecast_humid_max,
           coalesce(sum(sunshine_duration), 0.0) AS external_sunshine_sum,
           avg(sunshine_duration) AS external_sunshine_mean,
           max(sunshine_duration) AS external_sunshine_max,
           coalesce(sum(sunshine_duration_forecast), 0.0) AS forecast_sunshine_sum,
           avg(sunshine_duration_forecast) AS forecast_sunshine_mean,
           max(sunshine_duration_forecast) AS forecast_sunshine_max,
           avg(temp_diff_int_ext) AS computed_temp_diff_int_ext_mean,
           min(temp_diff_int_ext) AS computed_temp_diff_int_ext_min,
           max(temp_diff_int_ext) AS computed_temp_diff_int_ext_max,
           avg(humid_diff_int_ext) AS computed_humid_diff_int_ext_mean,
           min(humid_diff_int_ext) AS computed_humid_diff_int_ext_min,
           max(humid_diff_int_ext) AS computed_humid_diff_int_ext_max
    FROM joined j LEFT JOIN zones z USING (site_id)
    GROUP BY 1, 2
), day_bounds AS (
    SELECT site_id, min(day) AS lo, max(day) AS hi FROM rollup GROUP BY site_id
), day_grid AS (
    SELECT b.site_id, CAST(g.d AS DATE) AS day, r.external_temp_mean, r.external_temp_min, r.external_temp_max, r.internal_temp_mean, r.internal_temp_min, r.internal_temp_max, r.forecast_temp_mean, r.forecast_temp_min, r.forecast_temp_max, r.external_humid_mean, r.external_humid_min, r.external_humid_max, r.internal_humid_mean, r.internal_humid_min, r.internal_humid_max, r.forecast_humid_mean, r.forecast_humid_min, r.forecast_humid_max, coalesce(r.external_sunshine_sum, 0.0) AS external_sunshine_sum, r.external_sunshine_mean, r.external_sunshine_max, coalesce(r.forecast_sunshine_sum, 0.0) AS forecast_sunshine_sum, r.forecast_sunshine_mean, r.forecast_sunshine_max, r.computed_temp_diff_int_ext_mean, r.computed_temp_diff_int_ext_min, r.computed_temp_diff_int_ext_max, r.computed_humid_diff_int_ext_mean, r.computed_humid_diff_int_ext_min, r.computed_humid_diff_int_ext_max
    FROM day_bounds b, LATERAL (SELECT unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP),
                                                              INTERVAL 1 DAY)) AS d) g
    LEFT JOIN rollup r ON r.site_id = b.site_id AND r.day = CAST(g.d AS DATE)
), ranged AS (
    SELECT *, internal_temp_max - internal_temp_min AS internal_temp_delta, internal_humid_max - internal_humid_min AS internal_humid_delta, external_temp_max - external_temp_min AS external_temp_delta, external_humid_max - external_humid_min AS external_humid_delta,
           CAST(day <= DATE '2025-04-01' OR day >= DATE '2025-10-26' AS BIGINT) AS freezing_on_tomorrow
    FROM day_grid
), smoothed AS (
    SELECT *,
           avg(external_temp_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS external_temp_mean_MA3,
           avg(external_temp_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS external_temp_mean_MA5,
           avg(external_temp_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS external_temp_mean_MA7,
           avg(external_temp_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS external_temp_min_MA3,
           avg(external_temp_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS external_temp_min_MA5,
           avg(external_temp_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS external_temp_min_MA7,
           avg(external_temp_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS external_temp_max_MA3,
           avg(external_temp_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS external_temp_max_MA5,
           avg(external_temp_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS external_temp_max_MA7,
           avg(internal_temp_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS internal_temp_mean_MA3,
           avg(internal_temp_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS internal_temp_mean_MA5,
           avg(internal_temp_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS internal_temp_mean_MA7,
           avg(internal_temp_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS internal_temp_min_MA3,
           avg(internal_temp_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS internal_temp_min_MA5,
           avg(internal_temp_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS internal_temp_min_MA7,
           avg(internal_temp_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS internal_temp_max_MA3,
           avg(internal_temp_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS internal_temp_max_MA5,
           avg(internal_temp_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS internal_temp_max_MA7,
           avg(external_humid_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS external_humid_mean_MA3,
           avg(external_humid_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS external_humid_mean_MA5,
           avg(external_humid_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS external_humid_mean_MA7,
           avg(external_humid_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS external_humid_min_MA3,
           avg(external_humid_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS external_humid_min_MA5,
           avg(external_humid_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS external_humid_min_MA7,
           avg(external_humid_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS external_humid_max_MA3,
           avg(external_humid_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS external_humid_max_MA5,
           avg(external_humid_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS external_humid_max_MA7,
           avg(internal_humid_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS internal_humid_mean_MA3,
           avg(internal_humid_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS internal_humid_mean_MA5,
           avg(internal_humid_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS internal_humid_mean_MA7,
           avg(internal_humid_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS internal_humid_min_MA3,
           avg(internal_humid_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS internal_humid_min_MA5,
           avg(internal_humid_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS internal_humid_min_MA7,
           avg(internal_humid_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS internal_humid_max_MA3,
           avg(internal_humid_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS internal_humid_max_MA5,
           avg(internal_humid_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS internal_humid_max_MA7,
           avg(external_sunshine_sum) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS external_sunshine_sum_MA3,
           avg(external_sunshine_sum) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS external_sunshine_sum_MA5,
           avg(external_sunshine_sum) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS external_sunshine_sum_MA7,
           avg(external_sunshine_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS external_sunshine_mean_MA3,
           avg(external_sunshine_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS external_sunshine_mean_MA5,
           avg(external_sunshine_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS external_sunshine_mean_MA7,
           avg(external_sunshine_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS external_sunshine_max_MA3,
           avg(external_sunshine_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS external_sunshine_max_MA5,
           avg(external_sunshine_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS external_sunshine_max_MA7,
           avg(computed_temp_diff_int_ext_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS computed_temp_diff_int_ext_mean_MA3,
           avg(computed_temp_diff_int_ext_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS computed_temp_diff_int_ext_mean_MA5,
           avg(computed_temp_diff_int_ext_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS computed_temp_diff_int_ext_mean_MA7,
           avg(computed_temp_diff_int_ext_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS computed_temp_diff_int_ext_min_MA3,
           avg(computed_temp_diff_int_ext_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS computed_temp_diff_int_ext_min_MA5,
           avg(computed_temp_diff_int_ext_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS computed_temp_diff_int_ext_min_MA7,
           avg(computed_temp_diff_int_ext_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS computed_temp_diff_int_ext_max_MA3,
           avg(computed_temp_diff_int_ext_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS computed_temp_diff_int_ext_max_MA5,
           avg(computed_temp_diff_int_ext_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS computed_temp_diff_int_ext_max_MA7,
           avg(computed_humid_diff_int_ext_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS computed_humid_diff_int_ext_mean_MA3,
           avg(computed_humid_diff_int_ext_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS computed_humid_diff_int_ext_mean_MA5,
           avg(computed_humid_diff_int_ext_mean) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS computed_humid_diff_int_ext_mean_MA7,
           avg(computed_humid_diff_int_ext_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS computed_humid_diff_int_ext_min_MA3,
           avg(computed_humid_diff_int_ext_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS computed_humid_diff_int_ext_min_MA5,
           avg(computed_humid_diff_int_ext_min) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS computed_humid_diff_int_ext_min_MA7,
           avg(computed_humid_diff_int_ext_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS computed_humid_diff_int_ext_max_MA3,
           avg(computed_humid_diff_int_ext_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS computed_humid_diff_int_ext_max_MA5,
           avg(computed_humid_diff_int_ext_max) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS computed_humid_diff_int_ext_max_MA7,
           avg(internal_temp_delta) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS internal_temp_delta_MA3,
           avg(internal_temp_delta) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS internal_temp_delta_MA5,
           avg(internal_temp_delta) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS internal_temp_delta_MA7,
           avg(internal_humid_delta) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS internal_humid_delta_MA3,
           avg(internal_humid_delta) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS internal_humid_delta_MA5,
           avg(internal_humid_delta) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS internal_humid_delta_MA7,
           avg(external_temp_delta) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS external_temp_delta_MA3,
           avg(external_temp_delta) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS external_temp_delta_MA5,
           avg(external_temp_delta) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS external_temp_delta_MA7,
           avg(external_humid_delta) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS external_humid_delta_MA3,
           avg(external_humid_delta) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS external_humid_delta_MA5,
           avg(external_humid_delta) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS external_humid_delta_MA7
    FROM ranged
)
SELECT coalesce(o.site_id, t.site_id, h.site_id, f.site_id) AS site_id, coalesce(o.ts, t.ts, h.ts, f.ts) AS ts,
       o.temp_ext, o.humid_ext, o.sunshine_duration, t.temp_int, h.humid_int, f.temp_forecast, f.humid_forecast,
       f.sunshine_duration_forecast
FROM observed o FULL JOIN temp t ON o.site_id = t.site_id AND o.ts = t.ts
FULL JOIN humid h ON coalesce(o.site_id, t.site_id) = h.site_id AND coalesce(o.ts, t.ts) = h.ts
FULL JOIN forecast f ON coalesce(o.site_id, t.site_id, h.site_id) = f.site_id AND coalesce(o.ts, t.ts, h.ts) = f.ts
