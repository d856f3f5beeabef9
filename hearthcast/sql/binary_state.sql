-- Binary input states mapped to 1 (on), 0 (off) or null.
SELECT s.site_id, s.entity_id, s.state,
       CASE s.state WHEN 'on' THEN 1 WHEN 'off' THEN 0 END::BIGINT AS value
FROM state_changes s
JOIN (SELECT DISTINCT site_id, entity_id, kind FROM sensor_catalog WHERE role = 'input') c USING (site_id, entity_id)
WHERE c.kind = 'binary'
