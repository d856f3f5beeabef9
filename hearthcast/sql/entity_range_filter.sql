-- Landed rows of catalog input entities with last_changed in [2025-03-24 00:00Z, 2025-03-31 00:00Z).
WITH timed AS (
    SELECT s.*, CASE WHEN regexp_full_match(s.last_changed,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(s.last_changed AS TIMESTAMPTZ) END AS tstz
    FROM state_changes s
    WHERE (site_id, entity_id) IN (SELECT site_id, entity_id FROM sensor_catalog WHERE role = 'input')
)
SELECT site_id, entity_id, state, last_changed, last_updated, attributes, timezone('UTC', landed_at) AS landed_at
FROM timed
WHERE tstz >= TIMESTAMPTZ '2025-03-24 00:00:00+00' AND tstz < TIMESTAMPTZ '2025-03-31 00:00:00+00'
