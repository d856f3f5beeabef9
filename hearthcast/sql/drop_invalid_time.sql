-- Weather rows with a known instant.
WITH ranked AS (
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
)
SELECT * FROM hours WHERE ts IS NOT NULL
