SELECT checksum, CAST(count(*) AS BIGINT) AS versions, list_sort(list(DISTINCT file_name)) AS names,
       min(modified_ts) AS first_modified, max(modified_ts) AS last_modified, CAST(sum(file_size) AS BIGINT) AS total_bytes
FROM stage_files GROUP BY checksum HAVING count(*) >= 2
