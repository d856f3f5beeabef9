-- History-API responses set aside: status other than 200, or a body that is not a list of lists.
SELECT response_id, site_id, entity_id, status,
       CASE WHEN status IS NULL OR status <> 200 THEN 'bad_status' ELSE 'unparseable' END AS reason
FROM state_responses
WHERE status IS NULL OR status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(CAST(body AS JSON)) <> 'ARRAY'
   OR json_type(CAST(body AS JSON) -> 0) NOT IN ('ARRAY')
