-- Landed state rows tagged with their input sensor; other entities dropped.
SELECT s.site_id, s.entity_id, c.sensor, c.data_col, c.kind, s.state, s.last_changed
FROM state_changes s
JOIN (SELECT DISTINCT site_id, entity_id, sensor, data_col, kind FROM sensor_catalog WHERE role = 'input') c
  USING (site_id, entity_id)
