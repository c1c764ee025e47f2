WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(time)) + INTERVAL 1 MONTH, max(time), INTERVAL 1 MONTH)) AS as_of
  FROM station_readings
), w AS (
  SELECT station, as_of,
         avg(CASE WHEN (isnan(water_temp_avg) OR CAST(water_temp_avg AS VARCHAR) LIKE '%nan') THEN NULL ELSE water_temp_avg END) AS m_water_temp_avg,
         avg(CASE WHEN (isnan(water_salinity_avg) OR CAST(water_salinity_avg AS VARCHAR) LIKE '%nan') THEN NULL ELSE water_salinity_avg END) AS m_water_salinity_avg,
         avg(CASE WHEN (isnan(tsg_t_avg) OR CAST(tsg_t_avg AS VARCHAR) LIKE '%nan') THEN NULL ELSE tsg_t_avg END) AS m_tsg_t_avg,
         avg(CASE WHEN (isnan(tsg_s_avg) OR CAST(tsg_s_avg AS VARCHAR) LIKE '%nan') THEN NULL ELSE tsg_s_avg END) AS m_tsg_s_avg,
         count(*) AS n
  FROM station_readings JOIN months ON time BETWEEN as_of - INTERVAL 365 DAY AND as_of
  GROUP BY station, as_of
)
SELECT s.station, m.as_of,
       CASE lower(replace(s.temp_var, '_', '')) WHEN 'watertempavg' THEN m_water_temp_avg WHEN 'watersalinityavg' THEN m_water_salinity_avg
            WHEN 'tsgtavg' THEN m_tsg_t_avg WHEN 'tsgsavg' THEN m_tsg_s_avg END AS mean_temp,
       CASE lower(replace(s.sal_var, '_', '')) WHEN 'watertempavg' THEN m_water_temp_avg WHEN 'watersalinityavg' THEN m_water_salinity_avg
            WHEN 'tsgtavg' THEN m_tsg_t_avg WHEN 'tsgsavg' THEN m_tsg_s_avg END AS mean_sal,
       coalesce(w.n, 0) AS n_readings
FROM stations s CROSS JOIN months m LEFT JOIN w ON s.station = w.station AND m.as_of = w.as_of
