-- Input sensors without any stored history row.
SELECT DISTINCT site_id, data_col FROM sensor_catalog c
WHERE role = 'input'
  AND NOT EXISTS (SELECT 1 FROM sensor_history h WHERE h.site_id = c.site_id AND h.data_col = c.data_col)
