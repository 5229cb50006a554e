WITH v AS (SELECT file_name, count(*) AS versions, count(DISTINCT checksum) AS checksums,
                  min(modified_ts) AS first_modified, max(modified_ts) AS last_modified
           FROM stage_files GROUP BY file_name HAVING count(*) >= 2),
l AS (SELECT file_name, count(DISTINCT checksum) AS n FROM load_ledger WHERE status = 'LOADED' GROUP BY file_name)
SELECT v.file_name, CAST(v.versions AS BIGINT) AS versions, CAST(v.checksums AS BIGINT) AS checksums,
       v.first_modified, v.last_modified, CAST(coalesce(l.n, 0) AS BIGINT) AS loaded_checksums,
       coalesce(l.n, 0) > 1 AS reloaded
FROM v LEFT JOIN l USING (file_name)
