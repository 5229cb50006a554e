SELECT file_name, arg_min(file_id, (modified_ts, file_id)) AS file_id, min(modified_ts) AS modified_ts, CAST(count(*) AS BIGINT) AS versions
FROM stage_files GROUP BY file_name
