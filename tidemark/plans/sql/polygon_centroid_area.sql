WITH parts AS (
  SELECT feature_no, unnest(coordinates) AS part, generate_subscripts(coordinates, 1) AS pi
  FROM habitat_polygons WHERE coordinates IS NOT NULL
),
rings AS (SELECT feature_no, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM parts),
verts AS (SELECT feature_no, pi, ri, ring, unnest(ring) AS a, generate_subscripts(ring, 1) AS vi FROM rings),
origin AS (
  SELECT feature_no, 6378137.0 * radians(flatten(flatten(coordinates))[1][1]) AS ox,
         6378137.0 * ln(tan(pi() / 4 + radians(flatten(flatten(coordinates))[1][2]) / 2)) AS oy
  FROM habitat_polygons WHERE coordinates IS NOT NULL
),
edges AS (
  SELECT v.feature_no, v.pi, v.ri,
         6378137.0 * radians(v.a[1]) - o.ox AS ax, 6378137.0 * ln(tan(pi() / 4 + radians(v.a[2]) / 2)) - o.oy AS ay,
         6378137.0 * radians(v.ring[v.vi % len(v.ring) + 1][1]) - o.ox AS bx,
         6378137.0 * ln(tan(pi() / 4 + radians(v.ring[v.vi % len(v.ring) + 1][2]) / 2)) - o.oy AS by_
  FROM verts v JOIN origin o ON v.feature_no = o.feature_no
),
ring_sums AS (
  SELECT feature_no, pi, ri, sum(ax * by_ - bx * ay) AS a2, sum((ax + bx) * (ax * by_ - bx * ay)) AS mx,
         sum((ay + by_) * (ax * by_ - bx * ay)) AS my
  FROM edges GROUP BY feature_no, pi, ri
),
tot AS (
  SELECT feature_no,
         sum(CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END * sign(a2) * a2 / 2) AS a,
         sum(CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END * sign(a2) * mx / 6) AS mx,
         sum(CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END * sign(a2) * my / 6) AS my
  FROM ring_sums GROUP BY feature_no
),
layers AS (SELECT layer, count(properties.Shape_STArea) > 0 AS has_area FROM habitat_polygons GROUP BY layer),
cents AS (
  SELECT h.feature_no, h.layer, h.feature_index, coalesce(t.a, 0.0) AS mercator_area_m2,
         CASE WHEN t.a <> 0 THEN degrees(2 * atan(exp((o.oy + t.my / t.a) / 6378137.0)) - pi() / 2) END AS latitude,
         CASE WHEN t.a <> 0 THEN degrees((o.ox + t.mx / t.a) / 6378137.0) END AS longitude,
         CASE WHEN l.has_area THEN h.properties.Shape_STArea / 10000.0 ELSE coalesce(t.a, 0.0) / 10000.0 END AS habitat_area_ha
  FROM habitat_polygons h
  JOIN origin o ON h.feature_no = o.feature_no
  LEFT JOIN tot t ON h.feature_no = t.feature_no
  JOIN layers l ON h.layer = l.layer
)
SELECT feature_no, mercator_area_m2, latitude, longitude, habitat_area_ha FROM cents
