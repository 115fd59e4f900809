"""Explicit schemas for every input table, so no reader ever infers types.

ZIP codes and birthdays stay strings (leading zeros and free text must
survive); times are timestamps without zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DATE = T.DateType()
TS = T.TimestampNTZType()


def struct_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROFILE = struct_of(("email", STR), ("md5hash", STR))
DEMOGRAPHICS = struct_of(("email_md5", STR), ("age", INT), ("state", STR), ("zip", STR))
SUBSCRIBERS = struct_of(("email", STR), ("birthday", STR), ("state", STR), ("zip", STR))
APP_USERS = struct_of(("email", STR), ("zip", STR))
TRANSACTIONS = struct_of(
    ("feed_id", LONG),
    ("email_address", STR),
    ("dob", DATE),
    ("state", STR),
    ("zip", STR),
    ("created_at", TS),
)
FEED_ACCOUNTS = struct_of(("feedid", LONG), ("account_name", STR))
EMAIL_PROFILES = struct_of(("email_address", STR))
RESPONDERS = struct_of(("email", STR))
ZIP_LIST = struct_of(("zip_code", STR))
ZIP_UPLOADS = struct_of(("request_id", LONG), ("line_no", LONG), ("zip_code", STR))
USERS = struct_of(("id", LONG), ("username", STR), ("created_at", TS))

# The five channels in their fixed order; each owns six ledger columns.
CHANNELS = ("GREEN", "BLUE", "ARCAMAX", "ORANGE", "APPTNESS")
CHANNEL_FIELDS = (
    ("status", STR),
    ("ftp", STR),
    ("filecount", STR),
    ("filename", STR),
    ("filepath", STR),
    ("filesize", LONG),
)

REQUESTS = struct_of(
    ("id", LONG),
    ("request_uuid", STR),
    ("request_name", STR),
    ("request_type", STR),
    ("client_name", STR),
    ("created_by", LONG),
    ("criteria_type", STR),
    ("comp_type", STR),
    ("channel", STR),
    ("criteria_value", STR),
    ("zip_file_path", STR),
    ("output_dir", STR),
    ("overall_status", STR),
    *[(f"{c.lower()}_{f}", t) for c in CHANNELS for f, t in CHANNEL_FIELDS],
    ("merged_email_ftp", STR),
    ("merged_md5hash_ftp", STR),
    ("merged_email_filecount", LONG),
    ("merged_md5hash_filecount", LONG),
    ("command_text", STR),
    ("log_file", STR),
    ("stdout_text", STR),
    ("stderr_text", STR),
    ("return_code", INT),
    ("created_at", TS),
    ("started_at", TS),
    ("finished_at", TS),
)

# The log to which runs append each channel's status.
CHANNEL_UPDATES = struct_of(
    ("update_id", LONG),
    ("request_id", LONG),
    ("run_no", INT),
    ("channel", STR),
    ("status", STR),
    ("ftp", STR),
    ("row_count", LONG),
    ("updated_at", TS),
)

# Long form of one channel's progress: one row per appended update.
CHANNEL_RUNS = struct_of(
    ("request_id", LONG),
    ("channel", STR),
    ("seq", LONG),
    ("status", STR),
    ("filename", STR),
    ("path", STR),
    ("row_count", LONG),
    ("size_bytes", LONG),
)

# One delivered file as listed in a request's manifest.
MANIFEST_ENTRY = struct_of(
    ("filename", STR),
    ("channel", STR),
    ("path", STR),
    ("row_count", LONG),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "profile_green": PROFILE,
    "profile_blue": PROFILE,
    "demographics": DEMOGRAPHICS,
    "subscribers": SUBSCRIBERS,
    "app_users": APP_USERS,
    "transactions": TRANSACTIONS,
    "feed_accounts": FEED_ACCOUNTS,
    "email_profiles": EMAIL_PROFILES,
    "responders": RESPONDERS,
    "zip_list": ZIP_LIST,
    "zip_uploads": ZIP_UPLOADS,
    "users": USERS,
    "requests": REQUESTS,
    "channel_updates": CHANNEL_UPDATES,
}
