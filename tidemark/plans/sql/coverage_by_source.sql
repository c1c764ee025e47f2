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
SELECT data_source, count(*) AS n_sites,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS n_located,
       count(carbon_density_gCm2) AS n_with_target,
       count(*) FILTER (WHERE is_carbon_gap) AS n_gap,
       (count(*) FILTER (WHERE is_carbon_gap)) / count(*) AS gap_share
FROM merged
GROUP BY data_source
