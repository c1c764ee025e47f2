SELECT 'habitat' AS layer_kind, feature_no, layer, feature_index, list_transform(coordinates, lambda p: list_transform(p, lambda r: CASE WHEN len(r) > 0 AND r[len(r)] <> r[1] THEN list_append(r, r[1]) ELSE r END)) AS coordinates,
       CAST(coalesce(len(coordinates), 0) AS INTEGER) AS n_parts,
       CAST(coalesce(list_sum(list_transform(coordinates, lambda p: len(p))), 0) AS INTEGER) AS n_rings,
       CAST(coalesce(list_sum(list_transform(list_transform(coordinates, lambda p: list_transform(p, lambda r: CASE WHEN len(r) > 0 AND r[len(r)] <> r[1] THEN list_append(r, r[1]) ELSE r END)), lambda p: coalesce(list_sum(list_transform(p, lambda r: len(r))), 0))), 0) AS INTEGER) AS n_vertices,
       properties.Shape_STArea AS area_key, CAST(NULL AS VARCHAR) AS sediment_code
FROM habitat_polygons
UNION ALL
SELECT 'sediment' AS layer_kind, feature_no, layer, feature_index, list_transform(coordinates, lambda p: list_transform(p, lambda r: CASE WHEN len(r) > 0 AND r[len(r)] <> r[1] THEN list_append(r, r[1]) ELSE r END)) AS coordinates,
       CAST(coalesce(len(coordinates), 0) AS INTEGER) AS n_parts,
       CAST(coalesce(list_sum(list_transform(coordinates, lambda p: len(p))), 0) AS INTEGER) AS n_rings,
       CAST(coalesce(list_sum(list_transform(list_transform(coordinates, lambda p: list_transform(p, lambda r: CASE WHEN len(r) > 0 AND r[len(r)] <> r[1] THEN list_append(r, r[1]) ELSE r END)), lambda p: coalesce(list_sum(list_transform(p, lambda r: len(r))), 0))), 0) AS INTEGER) AS n_vertices,
       CAST(NULL AS DOUBLE) AS area_key, properties.SEDIMENT AS sediment_code
FROM sediment_polygons
