"""Schemas of the two tables written by ingestion: markers and errors.

A marker is either a *link* found on a page or a *visit* to a page. A visit has an empty
``link``, the HTTP status in ``tag`` and the redirect target, if any, in ``extras``.
"""

from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

MARKER_SCHEMA = StructType(
    [
        StructField("date", LongType()),
        StructField("source_host", StringType()),
        StructField("secure", BooleanType()),
        StructField("source", StringType()),
        StructField("link", StringType()),
        StructField("fragment", StringType()),
        StructField("tag", StringType()),
        StructField("extras", StringType()),
        StructField("data_origin", StringType()),
    ]
)
MARKER_COLUMNS = tuple(MARKER_SCHEMA.names)

# Fields of an error log entry.
ERROR_COLUMNS = ("SourcePage", "ErrorType", "Message", "OriginalMessage")
ERROR_SCHEMA = StructType([StructField(name, StringType()) for name in ERROR_COLUMNS])

# ErrorType values. A reject drops one record or link; a failure drops the rest of the archive.
# If body decoding is enabled and fails, the body is read as stored.
BAD_DATE = "Date parsing error"
BAD_URL = "Not an URL"
BAD_LINK = "Link normalization failed"
BROKEN_BODY = "Body unpacking failed"
UNSUPPORTED_CODING = "Unsupported body coding"
MISSING_FILE = "File not found"
UNREADABLE_ARCHIVE = "WARC Reader failed"
MALFORMED_RECORD = "Record malformed"
REJECT_TYPES = (BAD_DATE, BAD_URL, BAD_LINK)
FAILURE_TYPES = (MISSING_FILE, UNREADABLE_ARCHIVE, MALFORMED_RECORD)

# The fixed Message of a MALFORMED_RECORD entry.
MALFORMED_RECORD_MESSAGE = "The reader failed to process the record"


def prepend_schema_columns(schema: StructType, **leading_columns: str) -> str:
    """Return the DDL string for ``schema`` with extra columns, given as ``name="type"``, prepended."""
    column_types = leading_columns | {
        field.name: field.dataType.simpleString() for field in schema
    }
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
