WITH typed AS (
  SELECT
    record_no,
    site_id,
    site_name,
    CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
    region,
    habitat_type,
    sediment_type,
    CASE WHEN regexp_full_match(regexp_replace(carbon_density_gCm2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(carbon_density_gCm2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS carbon_density_gCm2,
    CASE WHEN regexp_full_match(regexp_replace(sequestration_rate_gCm2yr, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(sequestration_rate_gCm2yr, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sequestration_rate_gCm2yr,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 9.2e18 THEN CAST(CASE WHEN regexp_full_match(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS measurement_depth_cm,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(survey_year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(survey_year, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(regexp_replace(survey_year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(survey_year, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(regexp_replace(survey_year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(survey_year, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 9.2e18 THEN CAST(CASE WHEN regexp_full_match(regexp_replace(survey_year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(survey_year, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS survey_year,
    data_source,
    access_type,
    notes
  FROM site_records
),
latest AS (
  SELECT cache_key, payload, stored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY cache_key ORDER BY stored_at DESC, payload DESC) AS rn FROM covariate_cache
  ) WHERE rn = 1
),
parsed AS (
  SELECT cache_key, stored_at, payload,
         CASE WHEN regexp_full_match(cache_key, '\s*([^,]+),([^,]+)\s*')
                   AND regexp_full_match(trim(regexp_extract(cache_key, '^\s*([^,]+),([^,]+)\s*$', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND regexp_full_match(trim(regexp_extract(cache_key, '^\s*([^,]+),([^,]+)\s*$', 2)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN 'cell' WHEN regexp_full_match(cache_key, 'stn_(.+)_12mo') THEN 'station' END AS kind,
         replace(payload, 'NaN', 'null') AS js
  FROM latest
),
cached AS (
  SELECT ki, kj, sst, sss FROM (
    SELECT round(100 * CAST(trim(regexp_extract(cache_key, '^\s*([^,]+),([^,]+)\s*$', 1)) AS DOUBLE)) AS ki,
           round(100 * CAST(trim(regexp_extract(cache_key, '^\s*([^,]+),([^,]+)\s*$', 2)) AS DOUBLE)) AS kj,
           CAST(json_extract(js, '$.sst') AS DOUBLE) AS sst, CAST(json_extract(js, '$.sss') AS DOUBLE) AS sss,
           row_number() OVER (PARTITION BY round(100 * CAST(trim(regexp_extract(cache_key, '^\s*([^,]+),([^,]+)\s*$', 1)) AS DOUBLE)),
                                           round(100 * CAST(trim(regexp_extract(cache_key, '^\s*([^,]+),([^,]+)\s*$', 2)) AS DOUBLE))
                              ORDER BY stored_at DESC, payload DESC) AS rn
    FROM parsed WHERE kind = 'cell'
  ) WHERE rn = 1
),
cells AS (
  SELECT DISTINCT floor(100 * latitude + 0.5) / 100 AS cell_lat, floor(100 * longitude + 0.5) / 100 AS cell_lon
  FROM typed t WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM cached c WHERE c.ki = floor(100 * t.latitude + 0.5) AND c.kj = floor(100 * t.longitude + 0.5))
),
grid AS (
  SELECT dataset, latitude, longitude, CASE WHEN (isnan(value) OR CAST(value AS VARCHAR) LIKE '%nan') THEN NULL ELSE value END AS value FROM ocean_grid
),
box AS (
  SELECT c.cell_lat, c.cell_lon,
         avg(g.value) FILTER (WHERE g.dataset = 'sst_mean_climatology') AS sst,
         avg(g.value) FILTER (WHERE g.dataset = 'sss_mean_climatology') AS sss,
         count(g.value) FILTER (WHERE g.dataset = 'sst_mean_climatology') AS n_sst,
         count(g.value) FILTER (WHERE g.dataset = 'sss_mean_climatology') AS n_sss
  FROM cells c LEFT JOIN grid g
    ON g.latitude >= c.cell_lat - 0.05 AND g.latitude <= c.cell_lat + 0.05
   AND g.longitude >= c.cell_lon - 0.05 AND g.longitude <= c.cell_lon + 0.05
  GROUP BY c.cell_lat, c.cell_lon
)
SELECT t.record_no, CASE WHEN t.longitude IS NOT NULL THEN floor(100 * t.latitude + 0.5) / 100 END AS cell_lat,
       CASE WHEN t.latitude IS NOT NULL THEN floor(100 * t.longitude + 0.5) / 100 END AS cell_lon,
       coalesce(c.sst, b.sst) AS sea_surface_temperature_c, coalesce(c.sss, b.sss) AS sea_surface_salinity_pss,
       CASE WHEN c.ki IS NOT NULL THEN true WHEN b.cell_lat IS NOT NULL THEN false END AS from_cache
FROM typed t
LEFT JOIN cached c ON c.ki = floor(100 * t.latitude + 0.5) AND c.kj = floor(100 * t.longitude + 0.5)
LEFT JOIN box b ON b.cell_lat = floor(100 * t.latitude + 0.5) / 100 AND b.cell_lon = floor(100 * t.longitude + 0.5) / 100
