SELECT ROW_NUMBER() OVER (ORDER BY imported_at DESC, import_id DESC) AS position, import_id, filename, filesize,
       checksum, imported_at, cloud_provider
FROM import_manifest
