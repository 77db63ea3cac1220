SELECT path, file_name, sha256(content) AS checksum, CAST(octet_length(content) AS BIGINT) AS byte_size FROM landed_files
