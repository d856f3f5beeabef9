-- Stored history rows with typed instants; blank or unparseable times give null.
SELECT site_id, data_col,
       timezone('UTC', CASE WHEN regexp_full_match(datetime,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(datetime AS TIMESTAMPTZ) END) AS ts,
       value
FROM sensor_history
