WITH tsm AS (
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
vocab AS (SELECT * FROM (VALUES ('Salish Sea'), ('West Coast VI'), ('Central Coast'), ('North Coast'), ('Haida Gwaii'), ('NE Pacific')) t(region)),
served AS (SELECT r AS region, min(station) AS station FROM (SELECT station, unnest(served_regions) AS r FROM stations) GROUP BY r)
SELECT v.region, sv.station, t.mean_temp AS buoy_temperature_c, t.mean_sal AS buoy_salinity_pss
FROM vocab v LEFT JOIN served sv ON v.region = sv.region LEFT JOIN tsm t ON sv.station = t.station
