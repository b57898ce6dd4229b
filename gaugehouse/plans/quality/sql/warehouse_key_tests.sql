WITH facts AS (FROM stored_measurements),
     stations AS (FROM stored_stations),
     types AS (FROM stored_types),
     temperature AS $temperature_rows
SELECT * FROM $key_test_results
