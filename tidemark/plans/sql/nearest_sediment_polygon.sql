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
),
pts AS (
  SELECT feature_no AS pid, 6378137.0 * radians(longitude) AS px,
         6378137.0 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS py
  FROM cents WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
sparts AS (
  SELECT feature_no, unnest(coordinates) AS part, generate_subscripts(coordinates, 1) AS pi
  FROM sediment_polygons WHERE coordinates IS NOT NULL
),
srings AS (SELECT feature_no, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM sparts),
sverts AS (SELECT feature_no, pi, ri, ring, unnest(ring) AS a, generate_subscripts(ring, 1) AS vi FROM srings),
sedges AS (
  SELECT feature_no AS poly_id, pi, ri,
         6378137.0 * radians(a[1]) AS ax, 6378137.0 * ln(tan(pi() / 4 + radians(a[2]) / 2)) AS ay,
         6378137.0 * radians(ring[vi % len(ring) + 1][1]) AS bx,
         6378137.0 * ln(tan(pi() / 4 + radians(ring[vi % len(ring) + 1][2]) / 2)) AS by_
  FROM sverts
),
pe AS (
  SELECT p.pid, p.px, p.py, e.*,
         CASE WHEN (e.ay > p.py) <> (e.by_ > p.py) AND p.px < (e.bx - e.ax) * (p.py - e.ay) / (e.by_ - e.ay) + e.ax THEN 1 ELSE 0 END AS cross_,
         greatest(0.0, least(1.0, CASE WHEN (e.bx - e.ax) * (e.bx - e.ax) + (e.by_ - e.ay) * (e.by_ - e.ay) > 0
              THEN ((p.px - e.ax) * (e.bx - e.ax) + (p.py - e.ay) * (e.by_ - e.ay)) / ((e.bx - e.ax) * (e.bx - e.ax) + (e.by_ - e.ay) * (e.by_ - e.ay))
              ELSE 0.0 END)) AS t
  FROM pts p CROSS JOIN sedges e
),
per_ring AS (
  SELECT pid, poly_id, pi, ri, sum(cross_) % 2 = 1 AS odd,
         min(sqrt(pow(ax + t * (bx - ax) - px, 2) + pow(ay + t * (by_ - ay) - py, 2))) AS d
  FROM pe GROUP BY pid, poly_id, pi, ri
),
per_part AS (
  SELECT pid, poly_id, pi, bool_or(ri = 1 AND odd) AND NOT coalesce(bool_or(ri > 1 AND odd), false) AS inside, min(d) AS d
  FROM per_ring GROUP BY pid, poly_id, pi
),
per_poly AS (
  SELECT pid, poly_id, CASE WHEN bool_or(inside) THEN 0.0 ELSE min(d) END AS distance_m FROM per_part GROUP BY pid, poly_id
),
nearest_sed AS (
  SELECT pid, poly_id, distance_m FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY distance_m, poly_id) AS rn FROM per_poly
  ) WHERE rn = 1
)
SELECT p.pid AS feature_no, n.poly_id AS sediment_feature_no, n.distance_m,
       CASE WHEN n.poly_id IS NOT NULL THEN CASE s.properties.SEDIMENT WHEN 'mud/sand' THEN 'mud_sand' WHEN 'gravelly mud/san' THEN 'mud_sand'
            WHEN 'vegetation' THEN 'organic' WHEN 'gravelly sand' THEN 'sand' ELSE 'unknown' END END AS sediment_type
FROM pts p LEFT JOIN nearest_sed n ON p.pid = n.pid LEFT JOIN sediment_polygons s ON n.poly_id = s.feature_no
