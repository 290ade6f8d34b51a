SELECT DISTINCT upper(trim(sensor_id, ' ')) AS sensor_id, site
FROM sensors
WHERE sensor_id IS NOT NULL AND trim(sensor_id, ' ') <> ''
