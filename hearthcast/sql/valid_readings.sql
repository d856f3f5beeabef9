-- Routed state rows with a decodable value.
WITH routed AS (
    SELECT s.site_id, c.data_col, c.kind, s.state, s.last_changed
    FROM state_changes s
    JOIN (SELECT DISTINCT site_id, entity_id, data_col, kind FROM sensor_catalog WHERE role = 'input') c
      USING (site_id, entity_id)
), decoded AS (
    SELECT site_id, data_col, last_changed,
           CASE WHEN kind = 'numeric' AND regexp_full_match(state, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(regexp_replace(state, '^\s+|\s+$', '', 'g') AS DOUBLE)
                WHEN kind = 'binary' AND state = 'on' THEN 1.0
                WHEN kind = 'binary' AND state = 'off' THEN 0.0 END AS value
    FROM routed
)
SELECT site_id, data_col, last_changed, value FROM decoded WHERE value IS NOT NULL
