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
core_typed AS (
  SELECT
    record_no,
    site_id,
    site_name,
    CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
    region,
    CAST(NULL AS VARCHAR) AS habitat_type,
    CAST(NULL AS VARCHAR) AS sediment_type,
    CASE WHEN regexp_full_match(regexp_replace(carbon_density_gCm2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(carbon_density_gCm2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS carbon_density_gCm2,
    CAST(NULL AS DOUBLE) AS sequestration_rate_gCm2yr,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 9.2e18 THEN CAST(CASE WHEN regexp_full_match(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(measurement_depth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS measurement_depth_cm,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(survey_year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(survey_year, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(regexp_replace(survey_year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(survey_year, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(regexp_replace(survey_year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(survey_year, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 9.2e18 THEN CAST(CASE WHEN regexp_full_match(regexp_replace(survey_year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(survey_year, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS survey_year,
    data_source,
    CAST(NULL AS VARCHAR) AS access_type,
    notes
  FROM (SELECT * FROM core_surveys WHERE Ecosystem = 'SG')
),
carbon_typed AS (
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
    CAST(NULL AS VARCHAR) AS data_source,
    access_type,
    notes
  FROM carbon_surveys
),
core AS (
  SELECT record_no, site_id, site_name, latitude, longitude, region, 'eelgrass' AS habitat_type,
         CAST(NULL AS VARCHAR) AS sediment_type, carbon_density_gCm2, CAST(NULL AS DOUBLE) AS sequestration_rate_gCm2yr,
         measurement_depth_cm, survey_year, coalesce(data_source, '') || '; core survey compilation' AS data_source,
         'academic' AS access_type, notes
  FROM core_typed
),
carbon AS (
  SELECT record_no, site_id, site_name, latitude, longitude, region, habitat_type, sediment_type, carbon_density_gCm2,
         sequestration_rate_gCm2yr, measurement_depth_cm, survey_year, '; sediment carbon survey' AS data_source,
         'open' AS access_type, notes
  FROM carbon_typed
),
unioned AS (
  SELECT 1 AS source_rank, record_no, site_id, site_name, latitude, longitude, region, habitat_type, sediment_type, carbon_density_gCm2, sequestration_rate_gCm2yr, measurement_depth_cm, survey_year, data_source, access_type, notes FROM typed
  UNION ALL SELECT 3, record_no, site_id, site_name, latitude, longitude, region, habitat_type, sediment_type, carbon_density_gCm2, sequestration_rate_gCm2yr, measurement_depth_cm, survey_year, data_source, access_type, notes FROM core
  UNION ALL SELECT 4, record_no, site_id, site_name, latitude, longitude, region, habitat_type, sediment_type, carbon_density_gCm2, sequestration_rate_gCm2yr, measurement_depth_cm, survey_year, data_source, access_type, notes FROM carbon
),
flagged AS (
  SELECT site_id, CAST(source_rank AS INTEGER) AS source_rank, record_no, site_name, latitude, longitude, region, habitat_type,
         coalesce(sediment_type, 'unknown') AS sediment_type, carbon_density_gCm2, sequestration_rate_gCm2yr,
         measurement_depth_cm, survey_year, data_source, access_type, notes,
         (contains(coalesce(notes, ''), 'CARBON_GAP:') OR carbon_density_gCm2 IS NULL) AS is_carbon_gap
  FROM unioned
),
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY source_rank DESC, record_no DESC) AS rn
    FROM flagged WHERE site_id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT * FROM flagged WHERE site_id IS NULL
)
, cells AS (
  SELECT DISTINCT floor(100 * latitude + 0.5) / 100 AS cell_lat, floor(100 * longitude + 0.5) / 100 AS cell_lon
  FROM merged WHERE latitude IS NOT NULL AND longitude IS NOT NULL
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
),
tsm AS (
WITH w0 AS (
  SELECT station,
         avg(CASE WHEN (isnan(water_temp_avg) OR CAST(water_temp_avg AS VARCHAR) LIKE '%nan') THEN NULL ELSE water_temp_avg END) AS m_water_temp_avg,
         avg(CASE WHEN (isnan(water_salinity_avg) OR CAST(water_salinity_avg AS VARCHAR) LIKE '%nan') THEN NULL ELSE water_salinity_avg END) AS m_water_salinity_avg,
         avg(CASE WHEN (isnan(tsg_t_avg) OR CAST(tsg_t_avg AS VARCHAR) LIKE '%nan') THEN NULL ELSE tsg_t_avg END) AS m_tsg_t_avg,
         avg(CASE WHEN (isnan(tsg_s_avg) OR CAST(tsg_s_avg AS VARCHAR) LIKE '%nan') THEN NULL ELSE tsg_s_avg END) AS m_tsg_s_avg,
         count(*) AS n
  FROM station_readings
  WHERE time BETWEEN TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 365 DAY AND TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY station
)
SELECT s.station,
       CASE lower(replace(s.temp_var, '_', '')) WHEN 'watertempavg' THEN m_water_temp_avg WHEN 'watersalinityavg' THEN m_water_salinity_avg
            WHEN 'tsgtavg' THEN m_tsg_t_avg WHEN 'tsgsavg' THEN m_tsg_s_avg END AS mean_temp,
       CASE lower(replace(s.sal_var, '_', '')) WHEN 'watertempavg' THEN m_water_temp_avg WHEN 'watersalinityavg' THEN m_water_salinity_avg
            WHEN 'tsgtavg' THEN m_tsg_t_avg WHEN 'tsgsavg' THEN m_tsg_s_avg END AS mean_sal,
       coalesce(w.n, 0) AS n_readings
FROM stations s LEFT JOIN w0 w ON s.station = w.station
),
served AS (SELECT r AS region, min(station) AS station FROM (SELECT station, unnest(served_regions) AS r FROM stations) GROUP BY r),
reg AS (SELECT sv.region, t.mean_temp, t.mean_sal FROM served sv LEFT JOIN tsm t ON sv.station = t.station
        WHERE sv.region IN ('Salish Sea', 'West Coast VI', 'Central Coast', 'North Coast', 'Haida Gwaii', 'NE Pacific'))
SELECT m.source_rank, m.record_no, b.sst AS sea_surface_temperature_c, b.sss AS sea_surface_salinity_pss,
       coalesce(r.mean_temp, b.sst) AS buoy_temperature_c, coalesce(r.mean_sal, b.sss) AS buoy_salinity_pss
FROM merged m
LEFT JOIN box b ON b.cell_lat = floor(100 * m.latitude + 0.5) / 100 AND b.cell_lon = floor(100 * m.longitude + 0.5) / 100
LEFT JOIN reg r ON m.region = r.region
