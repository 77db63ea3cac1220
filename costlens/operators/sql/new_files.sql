SELECT sha256(content) AS checksum, arg_min(path, (landed_at, path)) AS path,
       arg_min(file_name, (landed_at, path)) AS file_name, COUNT(*) AS copies
FROM landed_files
WHERE sha256(content) NOT IN (SELECT checksum FROM import_manifest)
GROUP BY 1
