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
SELECT record_no,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN least((2 * 6371.0 * atan2(sqrt(least(greatest((pow(sin((radians(48.4284) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(48.4284)) * pow(sin((radians(-123.3698) - radians(longitude)) / 2), 2)), 0), 1)), sqrt(1 - least(greatest((pow(sin((radians(48.4284) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(48.4284)) * pow(sin((radians(-123.3698) - radians(longitude)) / 2), 2)), 0), 1)))), (2 * 6371.0 * atan2(sqrt(least(greatest((pow(sin((radians(49.2827) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(49.2827)) * pow(sin((radians(-123.1207) - radians(longitude)) / 2), 2)), 0), 1)), sqrt(1 - least(greatest((pow(sin((radians(49.2827) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(49.2827)) * pow(sin((radians(-123.1207) - radians(longitude)) / 2), 2)), 0), 1)))), (2 * 6371.0 * atan2(sqrt(least(greatest((pow(sin((radians(54.3164) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(54.3164)) * pow(sin((radians(-130.3259) - radians(longitude)) / 2), 2)), 0), 1)), sqrt(1 - least(greatest((pow(sin((radians(54.3164) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(54.3164)) * pow(sin((radians(-130.3259) - radians(longitude)) / 2), 2)), 0), 1))))) END AS min_distance_to_port_km,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1.0 / (least((2 * 6371.0 * atan2(sqrt(least(greatest((pow(sin((radians(48.4284) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(48.4284)) * pow(sin((radians(-123.3698) - radians(longitude)) / 2), 2)), 0), 1)), sqrt(1 - least(greatest((pow(sin((radians(48.4284) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(48.4284)) * pow(sin((radians(-123.3698) - radians(longitude)) / 2), 2)), 0), 1)))), (2 * 6371.0 * atan2(sqrt(least(greatest((pow(sin((radians(49.2827) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(49.2827)) * pow(sin((radians(-123.1207) - radians(longitude)) / 2), 2)), 0), 1)), sqrt(1 - least(greatest((pow(sin((radians(49.2827) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(49.2827)) * pow(sin((radians(-123.1207) - radians(longitude)) / 2), 2)), 0), 1)))), (2 * 6371.0 * atan2(sqrt(least(greatest((pow(sin((radians(54.3164) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(54.3164)) * pow(sin((radians(-130.3259) - radians(longitude)) / 2), 2)), 0), 1)), sqrt(1 - least(greatest((pow(sin((radians(54.3164) - radians(latitude)) / 2), 2) + cos(radians(latitude)) * cos(radians(54.3164)) * pow(sin((radians(-130.3259) - radians(longitude)) / 2), 2)), 0), 1))))) + 1.0) END AS anthropogenic_stress_index
FROM typed
