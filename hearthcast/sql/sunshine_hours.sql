-- Every position of the sunshine array of status-200 responses with an hourly object.
WITH parsed AS (
    SELECT response_id, CAST(body AS JSON) AS j
    FROM weather_responses WHERE status = 200 AND json_valid(body)
), arrays AS (
    SELECT response_id, CAST(j -> '$.hourly.sunshine_duration' AS DOUBLE[]) AS su
    FROM parsed WHERE json_type(j -> '$.hourly') = 'OBJECT'
), positions AS (
    SELECT *, unnest(range(len(su))) AS i FROM arrays WHERE su IS NOT NULL
)
SELECT response_id, CAST(i AS INTEGER) AS position, su[i + 1] AS sunshine_seconds,
       su[i + 1] / 3600.0 AS sunshine_hours
FROM positions
