WITH counted AS (
  SELECT site, region, CASE WHEN (isnan(percent_fines) OR CAST(percent_fines AS VARCHAR) LIKE '%nan') THEN NULL ELSE percent_fines END AS percent_fines,
         CASE WHEN (isnan(percent_oc) OR CAST(percent_oc AS VARCHAR) LIKE '%nan') THEN NULL ELSE percent_oc END AS percent_oc
  FROM grain_samples WHERE cover = 'Vegetated' AND region = 'British Columbia'
)
SELECT 'region' AS level, region, avg(percent_fines) AS percent_fines, avg(percent_oc) AS percent_oc, count(*) AS n_samples
FROM counted WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'all', NULL, avg(percent_fines), avg(percent_oc), count(*) FROM counted
