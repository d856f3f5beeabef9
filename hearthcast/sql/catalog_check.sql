-- Each site's expected sensors (name and role) missing from the catalog.
WITH expected(sensor, role) AS (VALUES ('temperature', 'input'), ('humidity', 'input'), ('boiler', 'input'),
                                       ('freezing', 'input'), ('prediction', 'output'),
                                       ('prediction_prob', 'output'))
SELECT DISTINCT s.site_id, e.sensor, e.role
FROM sites s, expected e
WHERE NOT EXISTS (SELECT 1 FROM sensor_catalog c
                  WHERE c.site_id = s.site_id AND c.sensor = e.sensor AND c.role = e.role)
