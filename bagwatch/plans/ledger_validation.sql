-- Ledger rows breaking a rule, with the rules they break.
WITH checked AS (
  SELECT *, concat_ws(',',
    CASE WHEN bucket IS NULL OR bag IS NULL OR file_name IS NULL OR fixity_date IS NULL THEN 'null_key' END,
    CASE WHEN file_md5sum IS NULL OR NOT regexp_full_match(file_md5sum, '[0-9a-f]{32}') THEN 'bad_md5' END,
    CASE WHEN file_crc32c IS NULL OR NOT regexp_full_match(file_crc32c, '[0-9a-f]{8}') THEN 'bad_crc' END,
    CASE WHEN NOT starts_with(file_name, bag || '/data/') THEN 'outside_bag' END,
    CASE WHEN file_size IS NULL OR file_size < 0 THEN 'bad_size' END,
    CASE WHEN file_updated_date IS NULL THEN 'null_updated' END) AS reasons
  FROM fixity_records)
SELECT * FROM checked WHERE reasons <> ''
