-- Each stored station row with each date of the look-back window.
SELECT DATE '2024-02-11' + CAST(unnest(range(8)) AS INT) AS day_, id AS station_id
FROM stored_stations
