WITH v AS (
  SELECT 'region' AS column_name, region AS value FROM site_records
  UNION ALL SELECT 'habitat_type', habitat_type FROM site_records
  UNION ALL SELECT 'sediment_type', coalesce(sediment_type, 'unknown') FROM site_records
  UNION ALL SELECT 'access_type', access_type FROM site_records
)
SELECT column_name, value, count(*) AS n_rows FROM v
WHERE value IS NULL
   OR (column_name = 'region' AND value NOT IN ('Salish Sea', 'West Coast VI', 'Central Coast', 'North Coast', 'Haida Gwaii', 'NE Pacific'))
   OR (column_name = 'habitat_type' AND value NOT IN ('eelgrass', 'eelgrass_dwarf', 'kelp', 'saltmarsh', 'mixed_seagrass'))
   OR (column_name = 'sediment_type' AND value NOT IN ('mud', 'sand', 'mud_sand', 'gravel', 'rocky', 'organic', 'unknown'))
   OR (column_name = 'access_type' AND value NOT IN ('open', 'restricted', 'grey_literature', 'academic', 'estimated'))
GROUP BY column_name, value
