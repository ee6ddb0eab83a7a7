-- For each grid response, a text that is equal exactly when the request and the content are.
-- uses: json_deliveries
SELECT response_id,
       concat_ws(' ', period_from, period_to,
                 md5(CASE WHEN json_type(doc) = 'OBJECT'
                          THEN json_normalize(json_merge_patch(doc, '{"generationtime_ms": null}'))::VARCHAR
                          ELSE payload END)) AS content
FROM json_deliveries
WHERE source_code = 'grid'
