SELECT feature_no, properties.SEDIMENT AS raw_code,
       CASE properties.SEDIMENT WHEN 'mud/sand' THEN 'mud_sand' WHEN 'gravelly mud/san' THEN 'mud_sand'
            WHEN 'vegetation' THEN 'organic' WHEN 'gravelly sand' THEN 'sand' ELSE 'unknown' END AS sediment_type
FROM sediment_polygons
