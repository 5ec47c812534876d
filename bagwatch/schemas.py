"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas and bound by column name, never
inferred, so a file written by another tool cannot silently change a type.
"""

from pyspark.sql import types as T

LEDGER_COLUMNS = [
    "bucket",
    "bag",
    "file_name",
    "file_size",
    "file_updated_date",
    "file_crc32c",
    "file_md5sum",
    "fixity_date",
]

LEDGER = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("bag", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("file_updated_date", T.TimestampType()),
        T.StructField("file_crc32c", T.StringType()),
        T.StructField("file_md5sum", T.StringType()),
        T.StructField("fixity_date", T.TimestampType()),
    ]
)

# Store listing as the object store reports it: digests in base64.
RAW_OBJECTS = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("updated", T.TimestampType()),
        T.StructField("crc32c", T.StringType()),
        T.StructField("md5_hash", T.StringType()),
    ]
)

# Listing with digests converted to lowercase hex.
OBJECTS = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("updated", T.TimestampType()),
        T.StructField("crc32c", T.StringType()),
        T.StructField("md5sum", T.StringType()),
    ]
)

CONTENTS = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("updated", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

NOTIFICATIONS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("resource_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)

NOTIFICATION_COLUMNS = [f.name for f in NOTIFICATIONS.fields]

# Lines of the manifest files stored in the bags.
MANIFEST_LINES = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("bag", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

BUCKET_SETTINGS = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("schedule", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("root_prefix", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

CURRENT_MANIFEST_COLUMNS = [
    "bucket",
    "bag",
    "file_name",
    "file_size",
    "file_updated_date",
    "fixity_date",
    "file_md5sum",
]

FILE_OPERATIONS_COLUMNS = [
    "bucket",
    "bag",
    "file_name",
    "fixity_date",
    "old_md5sum",
    "new_md5sum",
    "operation",
]

# Names the pipeline gives to files it writes into every bag.
MANIFEST_NAME = "manifest-md5sum.txt"
DATA_DIRECTORY = "data"

# Operation labels of the file history.
FILE_CREATED = "FILE_CREATED"
FILE_DELETED = "FILE_DELETED"
NEW_VERSION_UPLOADED = "NEW_VERSION_UPLOADED"
UNCHANGED = ""

# MD5 of zero bytes; equal empty files are not treated as shared content.
EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"
