-- Weather responses that give no hourly rows, one reason each.
WITH latest AS (
    SELECT max({'f': fetched_at, 'r': response_id}).r AS response_id
    FROM weather_responses GROUP BY site_id, kind, start_date, end_date
), parsed AS (
    SELECT w.*, w.response_id IN (SELECT response_id FROM latest) AS is_latest,
           CASE WHEN w.status = 200 AND json_valid(w.body) THEN CAST(w.body AS JSON) END AS j
    FROM weather_responses w
), arrays AS (
    SELECT *, json_type(j -> '$.hourly') = 'OBJECT' AS has_hourly,
           CAST(j -> '$.hourly.time' AS VARCHAR[]) AS t,
           CAST(j -> '$.hourly.temperature_2m' AS DOUBLE[]) AS te,
           CAST(j -> '$.hourly.relative_humidity_2m' AS DOUBLE[]) AS hu,
           CAST(j -> '$.hourly.sunshine_duration' AS DOUBLE[]) AS su
    FROM parsed
), judged AS (
    SELECT response_id, site_id, kind, start_date, end_date, status,
           CASE WHEN NOT is_latest THEN 'superseded'
                WHEN status IS NULL OR status <> 200 THEN 'bad_status'
                WHEN NOT coalesce(has_hourly, false) THEN 'unparseable'
                WHEN NOT coalesce(t IS NOT NULL AND te IS NOT NULL AND hu IS NOT NULL AND su IS NOT NULL
                                  AND len(t) = len(te) AND len(t) = len(hu) AND len(t) = len(su), false)
                THEN 'unequal_lengths' END AS reason
    FROM arrays
)
SELECT * FROM judged WHERE reason IS NOT NULL
