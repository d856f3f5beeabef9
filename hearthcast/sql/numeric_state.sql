-- Numeric input states parsed as numbers; junk is null.
SELECT s.site_id, s.entity_id, s.state,
       CASE WHEN regexp_full_match(s.state, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(regexp_replace(s.state, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
FROM state_changes s
JOIN (SELECT DISTINCT site_id, entity_id, kind FROM sensor_catalog WHERE role = 'input') c USING (site_id, entity_id)
WHERE c.kind = 'numeric'
