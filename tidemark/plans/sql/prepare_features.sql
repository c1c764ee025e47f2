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
)
, g AS (SELECT *, (contains(coalesce(notes, ''), 'CARBON_GAP:') OR carbon_density_gCm2 IS NULL) AS gap FROM typed),
med AS (SELECT median(CAST(latitude AS DOUBLE)) FILTER (WHERE NOT gap) AS m_latitude, median(CAST(longitude AS DOUBLE)) FILTER (WHERE NOT gap) AS m_longitude, median(CAST(measurement_depth_cm AS DOUBLE)) FILTER (WHERE NOT gap) AS m_measurement_depth_cm, median(CAST(survey_year AS DOUBLE)) FILTER (WHERE NOT gap) AS m_survey_year, median(CAST(sequestration_rate_gCm2yr AS DOUBLE)) FILTER (WHERE NOT gap) AS m_sequestration_rate_gCm2yr FROM g)
SELECT record_no, 'latitude' AS feature, coalesce(CAST(latitude AS DOUBLE), m.m_latitude) AS value, NOT gap AS is_training FROM g, med m WHERE m.m_latitude IS NOT NULL
UNION ALL
SELECT record_no, 'longitude' AS feature, coalesce(CAST(longitude AS DOUBLE), m.m_longitude) AS value, NOT gap AS is_training FROM g, med m WHERE m.m_longitude IS NOT NULL
UNION ALL
SELECT record_no, 'measurement_depth_cm' AS feature, coalesce(CAST(measurement_depth_cm AS DOUBLE), m.m_measurement_depth_cm) AS value, NOT gap AS is_training FROM g, med m WHERE m.m_measurement_depth_cm IS NOT NULL
UNION ALL
SELECT record_no, 'survey_year' AS feature, coalesce(CAST(survey_year AS DOUBLE), m.m_survey_year) AS value, NOT gap AS is_training FROM g, med m WHERE m.m_survey_year IS NOT NULL
UNION ALL
SELECT record_no, 'sequestration_rate_gCm2yr' AS feature, coalesce(CAST(sequestration_rate_gCm2yr AS DOUBLE), m.m_sequestration_rate_gCm2yr) AS value, NOT gap AS is_training FROM g, med m WHERE m.m_sequestration_rate_gCm2yr IS NOT NULL
