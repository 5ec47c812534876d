"""The ledger and its history as views in the session's catalogue, for SQL users.

The views are text over the ledger's own folder.  ``records`` reads which
partitions are published whenever it is queried, so each append shows at once
and a run in the making never does.  They last as long as the catalogue: beyond
the application only where Spark has a metastore (``enableHiveSupport``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from bagwatch import schemas
from bagwatch.sources import ledger, storage

# A merged catalogue file stands for all files before it by name; of the others the
# last one that names a run decides, unless a compaction replaced that partition.
RECORDS = """
WITH files AS (
  SELECT _metadata.file_name AS name, from_json(value, 'runs map<string,string>, replaced array<string>') AS entry
  FROM text.`{path}/{catalogue}`),
recent AS (
  SELECT * FROM files WHERE name >= (SELECT coalesce(max(name), '') FROM files WHERE name LIKE '%{merged}')),
latest AS (
  SELECT max_by(partition, name) AS partition FROM recent LATERAL VIEW explode(entry.runs) AS run, partition GROUP BY run),
published AS (
  SELECT partition FROM latest LEFT ANTI JOIN (SELECT explode(entry.replaced) AS partition FROM recent) USING (partition))
SELECT {columns} FROM parquet.`{path}` WHERE run_id IN (SELECT partition FROM published)
"""

CURRENT_MANIFEST = """
WITH held AS (SELECT * FROM {records} WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL),
latest AS (SELECT bucket, bag, max(fixity_date) AS fixity_date FROM held GROUP BY bucket, bag)
SELECT DISTINCT bucket, bag, file_name, file_size, file_updated_date, fixity_date, file_md5sum
FROM held JOIN latest USING (bucket, bag, fixity_date)
WHERE file_name IS NOT NULL AND file_md5sum IS NOT NULL
"""

# Each row tells what its run found and what the next run of its bag found before, so one
# grouping by file pairs the runs.  Structures keep null checksums apart from missing rows.
FILE_OPERATIONS = """
WITH held AS (SELECT * FROM {records} WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL),
runs AS (
  SELECT bucket, bag, fixity_date, lead(fixity_date) OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS next_date
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM held)),
files AS (
  SELECT DISTINCT bucket, bag, file_name, fixity_date, next_date, named_struct('md5sum', file_md5sum) AS found
  FROM held JOIN runs USING (bucket, bag, fixity_date) WHERE file_name IS NOT NULL),
sides AS (
  SELECT bucket, bag, file_name, fixity_date, found AS new, NULL AS old FROM files
  UNION ALL
  SELECT bucket, bag, file_name, next_date, NULL, found FROM files WHERE next_date IS NOT NULL),
pairs AS (
  SELECT bucket, bag, file_name, fixity_date, collect_set(old) AS olds, collect_set(new) AS news
  FROM sides GROUP BY bucket, bag, file_name, fixity_date)
SELECT DISTINCT bucket, bag, file_name, fixity_date, old.md5sum AS old_md5sum, new.md5sum AS new_md5sum,
       CASE WHEN old.md5sum = new.md5sum THEN '' WHEN old.md5sum IS NULL THEN 'FILE_CREATED'
            WHEN new.md5sum IS NULL THEN 'FILE_DELETED' ELSE 'NEW_VERSION_UPLOADED' END AS operation
FROM pairs LATERAL VIEW OUTER explode(olds) AS old LATERAL VIEW OUTER explode(news) AS new
WHERE old.md5sum IS NOT NULL OR new.md5sum IS NOT NULL
"""


def register_lasting_views(spark: SparkSession, path: str, data: str = "fixity_data", history: str = "fixity") -> None:
    """Create ``<data>.records``, ``<history>.current_manifest`` and ``<history>.file_operations`` where absent.

    Existing databases and views stay as they are.  A ledger that is missing, or
    a plain Parquet folder, becomes one that runs can be appended to.
    """
    ledger.adopt_ledger(spark, path)
    location = storage.normalize_uri(path).rstrip("/").replace("`", "``")
    records = f"{data}.records"
    columns = ", ".join(schemas.LEDGER_COLUMNS)
    for database in data, history:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    text = RECORDS.format(path=location, catalogue=ledger.CATALOGUE, merged=ledger.MERGED, columns=columns)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {records} AS {text}")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {history}.current_manifest AS {CURRENT_MANIFEST.format(records=records)}")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {history}.file_operations AS {FILE_OPERATIONS.format(records=records)}")
