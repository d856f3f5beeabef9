-- The instant written in each landed state row's last_changed text.
SELECT site_id, entity_id, last_changed,
       timezone('UTC', CASE WHEN regexp_full_match(last_changed,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(last_changed AS TIMESTAMPTZ) END) AS ts
FROM state_changes
