SELECT record_no, site_id, survey_year FROM (
  SELECT record_no, site_id, survey_year,
         row_number() OVER (PARTITION BY site_id ORDER BY record_no DESC) AS rn
  FROM site_records WHERE site_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT record_no, site_id, survey_year FROM site_records WHERE site_id IS NULL
