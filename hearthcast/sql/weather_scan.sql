-- Rows of every good weather response (refetches included), one per array position.
WITH parsed AS (
    SELECT response_id, site_id, kind, CAST(body AS JSON) AS j
    FROM weather_responses WHERE status = 200 AND json_valid(body)
), arrays AS (
    SELECT response_id, site_id, kind,
           CAST(j -> '$.hourly.time' AS VARCHAR[]) AS t,
           CAST(j -> '$.hourly.temperature_2m' AS DOUBLE[]) AS te,
           CAST(j -> '$.hourly.relative_humidity_2m' AS DOUBLE[]) AS hu,
           CAST(j -> '$.hourly.sunshine_duration' AS DOUBLE[]) AS su
    FROM parsed
), good AS (
    SELECT * FROM arrays
    WHERE t IS NOT NULL AND te IS NOT NULL AND hu IS NOT NULL AND su IS NOT NULL
      AND len(t) = len(te) AND len(t) = len(hu) AND len(t) = len(su)
), positions AS (
    SELECT *, unnest(range(len(t))) AS i FROM good
)
SELECT response_id, CAST(i AS INTEGER) AS position, site_id, kind, t[i + 1] AS datetime,
       te[i + 1] AS temp_ext, hu[i + 1] AS humid_ext, su[i + 1] / 3600.0 AS sunshine_duration
FROM positions
