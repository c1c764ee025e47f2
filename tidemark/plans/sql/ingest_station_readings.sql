WITH k AS (
  SELECT r.station, r.time, r.received_at,
         (CASE WHEN isnan(CASE lower(replace(s.temp_var, '_', '')) WHEN 'watertempavg' THEN r.water_temp_avg WHEN 'watersalinityavg' THEN r.water_salinity_avg
              WHEN 'tsgtavg' THEN r.tsg_t_avg WHEN 'tsgsavg' THEN r.tsg_s_avg END) THEN NULL ELSE CASE lower(replace(s.temp_var, '_', '')) WHEN 'watertempavg' THEN r.water_temp_avg WHEN 'watersalinityavg' THEN r.water_salinity_avg
              WHEN 'tsgtavg' THEN r.tsg_t_avg WHEN 'tsgsavg' THEN r.tsg_s_avg END END) AS temp,
         (CASE WHEN isnan(CASE lower(replace(s.sal_var, '_', '')) WHEN 'watertempavg' THEN r.water_temp_avg WHEN 'watersalinityavg' THEN r.water_salinity_avg
              WHEN 'tsgtavg' THEN r.tsg_t_avg WHEN 'tsgsavg' THEN r.tsg_s_avg END) THEN NULL ELSE CASE lower(replace(s.sal_var, '_', '')) WHEN 'watertempavg' THEN r.water_temp_avg WHEN 'watersalinityavg' THEN r.water_salinity_avg
              WHEN 'tsgtavg' THEN r.tsg_t_avg WHEN 'tsgsavg' THEN r.tsg_s_avg END END) AS sal
  FROM station_readings r JOIN stations s ON r.station = s.station
)
SELECT station, time, CASE WHEN (isnan(temp) OR CAST(temp AS VARCHAR) LIKE '%nan') THEN NULL ELSE temp END AS temp, CASE WHEN (isnan(sal) OR CAST(sal AS VARCHAR) LIKE '%nan') THEN NULL ELSE sal END AS sal,
       received_at, n_copies
FROM (
  SELECT *, row_number() OVER (PARTITION BY station, time ORDER BY received_at DESC, temp DESC NULLS LAST, sal DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY station, time) AS n_copies
  FROM k
) WHERE rn = 1
