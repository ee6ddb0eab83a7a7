-- JSON deliveries with their verdict.
-- uses: json_deliveries, validate_json_payloads
SELECT * FROM json_deliveries JOIN validate_json_payloads USING (source_code, response_id, station_id)
