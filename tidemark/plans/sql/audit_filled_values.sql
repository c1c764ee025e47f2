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
, counted AS (
  SELECT site, region, CASE WHEN (isnan(percent_fines) OR CAST(percent_fines AS VARCHAR) LIKE '%nan') THEN NULL ELSE percent_fines END AS percent_fines,
         CASE WHEN (isnan(percent_oc) OR CAST(percent_oc AS VARCHAR) LIKE '%nan') THEN NULL ELSE percent_oc END AS percent_oc
  FROM grain_samples WHERE cover = 'Vegetated' AND region = 'British Columbia'
), iso AS (
  SELECT CASE site WHEN 'Padilla Bay' THEN 'Padilla Bay, WA' WHEN 'Skagit Bay' THEN 'Skagit County (3 Bays)' ELSE site END AS site,
         CASE WHEN (isnan(avg_d13C) OR CAST(avg_d13C AS VARCHAR) LIKE '%nan') THEN NULL ELSE avg_d13C END AS c13,
         CASE WHEN (isnan(avg_d15N) OR CAST(avg_d15N AS VARCHAR) LIKE '%nan') THEN NULL ELSE avg_d15N END AS n15
  FROM isotope_samples
),
iso_means AS (
  SELECT site, avg(c13) AS d13C, avg(n15) AS d15N, count(*) AS n_rows FROM iso WHERE site IS NOT NULL GROUP BY site
),
site_means AS (SELECT site, region, avg(percent_fines) AS f, avg(percent_oc) AS o FROM counted WHERE site IS NOT NULL GROUP BY site, region),
region_means AS (SELECT region, avg(percent_fines) AS f, avg(percent_oc) AS o FROM counted WHERE region IS NOT NULL GROUP BY region),
overall AS (SELECT avg(percent_oc) AS o FROM counted),
j AS (
  SELECT m.source_rank, m.record_no, m.site_id, m.site_name, s.f AS sf, s.o AS so, r.f AS rf, r.o AS ro,
         coalesce(m.region IN ('Salish Sea', 'West Coast VI', 'Central Coast', 'North Coast', 'Haida Gwaii', 'NE Pacific')
                  AND m.habitat_type IN ('eelgrass', 'eelgrass_dwarf', 'kelp', 'saltmarsh', 'mixed_seagrass')
                  AND m.habitat_type <> 'kelp', false) AS eligible
  FROM merged m
  LEFT JOIN site_means s ON m.site_name = s.site AND m.region = s.region
  LEFT JOIN region_means r ON m.region = r.region
),
f AS (
  SELECT *, CASE WHEN eligible THEN coalesce(sf, rf, 1.92) ELSE sf END AS ff,
            CASE WHEN eligible THEN coalesce(so, ro, (SELECT o FROM overall)) ELSE so END AS fo
  FROM j
),
cm AS (SELECT avg(ff) AS mf, avg(fo) AS mo FROM f),
iso_j AS (
  SELECT f.*, i.d13C, i.d15N, i.site IS NOT NULL AS matched FROM f LEFT JOIN iso_means i ON f.site_name = i.site
),
mm AS (SELECT avg(d13C) AS a, avg(d15N) AS b FROM iso_j WHERE matched), cells AS (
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
        WHERE sv.region IN ('Salish Sea', 'West Coast VI', 'Central Coast', 'North Coast', 'Haida Gwaii', 'NE Pacific')),
pts AS (SELECT source_rank, record_no, latitude, longitude FROM merged WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
neighbours AS (
  SELECT a.source_rank, a.record_no, count(*) - 1 AS n
  FROM pts a CROSS JOIN pts b
  WHERE (2 * 6371.0088 * atan2(sqrt(least(greatest((pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)), 0), 1)), sqrt(1 - least(greatest((pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)), 0), 1)))) <= 15.0
  GROUP BY a.source_rank, a.record_no
),
stress AS (
  SELECT source_rank, record_no,
         CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1.0 / (least((2 * 6371.0 * atan2(sqrt(least(greatest((pow(sin((radians(48.4284) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(48.4284)) * pow(sin((radians(-123.3698) - radians(longitude)) / 2), 2)), 0), 1)), sqrt(1 - least(greatest((pow(sin((radians(48.4284) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(48.4284)) * pow(sin((radians(-123.3698) - radians(longitude)) / 2), 2)), 0), 1)))), (2 * 6371.0 * atan2(sqrt(least(greatest((pow(sin((radians(49.2827) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(49.2827)) * pow(sin((radians(-123.1207) - radians(longitude)) / 2), 2)), 0), 1)), sqrt(1 - least(greatest((pow(sin((radians(49.2827) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(49.2827)) * pow(sin((radians(-123.1207) - radians(longitude)) / 2), 2)), 0), 1)))), (2 * 6371.0 * atan2(sqrt(least(greatest((pow(sin((radians(54.3164) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(54.3164)) * pow(sin((radians(-130.3259) - radians(longitude)) / 2), 2)), 0), 1)), sqrt(1 - least(greatest((pow(sin((radians(54.3164) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(54.3164)) * pow(sin((radians(-130.3259) - radians(longitude)) / 2), 2)), 0), 1))))) + 1.0) END AS anthropogenic_stress_index
  FROM merged
),
long AS (
  SELECT m.source_rank, m.record_no, unnest([
    {'measure': 'latitude', 'value': m.latitude, 'origin': 'own'},
    {'measure': 'longitude', 'value': m.longitude, 'origin': 'own'},
    {'measure': 'measurement_depth_cm', 'value': CAST(m.measurement_depth_cm AS DOUBLE), 'origin': 'own'},
    {'measure': 'survey_year', 'value': CAST(m.survey_year AS DOUBLE), 'origin': 'own'},
    {'measure': 'anthropogenic_stress_index', 'value': s.anthropogenic_stress_index, 'origin': 'own'},
    {'measure': 'neighbor_density_15km', 'value': CAST(n.n AS DOUBLE), 'origin': 'own'},
    {'measure': 'sea_surface_temperature_c', 'value': b.sst, 'origin': 'grid'},
    {'measure': 'sea_surface_salinity_pss', 'value': b.sss, 'origin': 'grid'},
    {'measure': 'percent_fines', 'value': coalesce(i.ff, (SELECT mf FROM cm)),
     'origin': CASE WHEN i.sf IS NOT NULL THEN 'site' WHEN i.eligible AND i.rf IS NOT NULL THEN 'region' WHEN i.eligible THEN 'default' ELSE 'mean' END},
    {'measure': 'percent_oc', 'value': coalesce(i.fo, (SELECT mo FROM cm)),
     'origin': CASE WHEN i.so IS NOT NULL THEN 'site' WHEN i.eligible AND i.ro IS NOT NULL THEN 'region' WHEN i.eligible THEN 'default' ELSE 'mean' END},
    {'measure': 'd13C', 'value': CASE WHEN i.matched THEN i.d13C ELSE (SELECT a FROM mm) END, 'origin': CASE WHEN i.matched THEN 'site' ELSE 'mean' END},
    {'measure': 'd15N', 'value': CASE WHEN i.matched THEN i.d15N ELSE (SELECT b FROM mm) END, 'origin': CASE WHEN i.matched THEN 'site' ELSE 'mean' END},
    {'measure': 'buoy_temperature_c', 'value': coalesce(r.mean_temp, b.sst), 'origin': CASE WHEN r.mean_temp IS NOT NULL THEN 'station' ELSE 'grid' END},
    {'measure': 'buoy_salinity_pss', 'value': coalesce(r.mean_sal, b.sss), 'origin': CASE WHEN r.mean_sal IS NOT NULL THEN 'station' ELSE 'grid' END}
  ], recursive := true)
  FROM merged m
  JOIN iso_j i ON i.source_rank = m.source_rank AND i.record_no = m.record_no
  JOIN stress s ON s.source_rank = m.source_rank AND s.record_no = m.record_no
  LEFT JOIN neighbours n ON n.source_rank = m.source_rank AND n.record_no = m.record_no
  LEFT JOIN box b ON b.cell_lat = floor(100 * m.latitude + 0.5) / 100 AND b.cell_lon = floor(100 * m.longitude + 0.5) / 100
  LEFT JOIN reg r ON m.region = r.region
),
medians AS (SELECT measure, median(value) AS median FROM long WHERE measure NOT LIKE 'buoy%' GROUP BY measure)
SELECT source_rank, record_no, measure, coalesce(value, median) AS value,
       CASE WHEN value IS NOT NULL THEN origin WHEN median IS NOT NULL THEN 'median' ELSE 'missing' END AS origin
FROM long LEFT JOIN medians USING (measure)
