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
, rec AS (
  SELECT record_no, latitude, longitude FROM typed
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND carbon_density_gCm2 IS NULL
),
don AS (
  SELECT record_no, latitude, longitude, carbon_density_gCm2 FROM typed
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND carbon_density_gCm2 IS NOT NULL AND habitat_type = 'eelgrass'
),
pairs AS (
  SELECT r.record_no, d.record_no AS donor_record_no, d.carbon_density_gCm2 AS donor_carbon_gCm2,
         (2 * 6371.0 * atan2(sqrt(least(greatest((pow(sin((radians(d.latitude) - radians(r.latitude)) / 2), 2) + cos(radians(r.latitude)) * cos(radians(d.latitude)) * pow(sin((radians(d.longitude) - radians(r.longitude)) / 2), 2)), 0), 1)), sqrt(1 - least(greatest((pow(sin((radians(d.latitude) - radians(r.latitude)) / 2), 2) + cos(radians(r.latitude)) * cos(radians(d.latitude)) * pow(sin((radians(d.longitude) - radians(r.longitude)) / 2), 2)), 0), 1)))) AS distance_km
  FROM rec r CROSS JOIN don d
)
SELECT r.record_no, p.donor_record_no, p.donor_carbon_gCm2, p.distance_km
FROM rec r LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_no ORDER BY distance_km, donor_record_no) AS rn FROM pairs) WHERE rn = 1
) p ON r.record_no = p.record_no
