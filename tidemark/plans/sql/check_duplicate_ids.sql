SELECT site_id, count(*) AS n_rows, min(record_no) AS first_record_no, max(record_no) AS last_record_no
FROM site_records WHERE site_id IS NOT NULL GROUP BY site_id HAVING count(*) > 1
