WITH iso AS (
  SELECT CASE site WHEN 'Padilla Bay' THEN 'Padilla Bay, WA' WHEN 'Skagit Bay' THEN 'Skagit County (3 Bays)' ELSE site END AS site,
         CASE WHEN (isnan(avg_d13C) OR CAST(avg_d13C AS VARCHAR) LIKE '%nan') THEN NULL ELSE avg_d13C END AS c13,
         CASE WHEN (isnan(avg_d15N) OR CAST(avg_d15N AS VARCHAR) LIKE '%nan') THEN NULL ELSE avg_d15N END AS n15
  FROM isotope_samples
),
iso_means AS (
  SELECT site, avg(c13) AS d13C, avg(n15) AS d15N, count(*) AS n_rows FROM iso WHERE site IS NOT NULL GROUP BY site
)
SELECT site, d13C, d15N, n_rows FROM iso_means
