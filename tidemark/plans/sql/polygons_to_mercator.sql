SELECT 'habitat' AS layer_kind, feature_no, list_transform(coordinates, lambda p: list_transform(p, lambda r: list_transform(r, lambda v: [6378137.0 * radians(v[1]), 6378137.0 * ln(tan(pi() / 4 + radians(v[2]) / 2))]))) AS coordinates FROM habitat_polygons
UNION ALL
SELECT 'sediment', feature_no, list_transform(coordinates, lambda p: list_transform(p, lambda r: list_transform(r, lambda v: [6378137.0 * radians(v[1]), 6378137.0 * ln(tan(pi() / 4 + radians(v[2]) / 2))]))) FROM sediment_polygons
