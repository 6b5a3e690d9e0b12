"""Input schemas, constants and terminology shared by all jobs.

A *booking* is one scheduled call. A *meeting* is one invitee's seat in it. The scheduling service
sends an *event* when a meeting is created or canceled, and may *deliver* that event many times.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CREATED = "invitee.created"
CANCELED = "invitee.canceled"

# Label for events whose type is not in the channel map, in reports that include them.
UNMAPPED = "unmapped"

TEXT = StringType()
AMOUNT = DecimalType(18, 2)
TOTAL_AMOUNT = DecimalType(28, 2)


def struct_type(**fields: DataType) -> StructType:
    """Build a `StructType` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MEMBERSHIP_SCHEMA = struct_type(user_uri=TEXT, user_name=TEXT)


def build_event_document_schema(membership: DataType = MEMBERSHIP_SCHEMA) -> StructType:
    """Build the schema of the webhook fields used by reports, with hosts typed as `membership`."""
    return struct_type(
        event_kind=TEXT,
        created_at=TEXT,
        created_by=TEXT,
        payload=struct_type(
            uri=TEXT,
            email=TEXT,
            timezone=TEXT,
            old_invitee=TEXT,
            tracking=struct_type(utm_source=TEXT, utm_campaign=TEXT),
            form_entries=ArrayType(struct_type(question=TEXT, reply=TEXT)),
            scheduled_event=struct_type(
                uri=TEXT,
                event_type=TEXT,
                start_time=TEXT,
                end_time=TEXT,
                event_memberships=ArrayType(membership),
            ),
        ),
        raw_body=TEXT,
    )


EVENT_DOCUMENT_SCHEMA = build_event_document_schema()

INVITEE_EVENTS_SCHEMA = StructType(
    struct_type(delivery_id=TEXT, received_at=TimestampType()).fields
    + EVENT_DOCUMENT_SCHEMA.fields
)
WEBHOOK_DELIVERIES_SCHEMA = struct_type(
    delivery_id=TEXT, received_at=TimestampType(), body=TEXT
)
EVENT_OBJECTS_SCHEMA = struct_type(
    object_key=TEXT, last_modified=TimestampType(), object_text=TEXT
)
EXPORT_RECORDS_SCHEMA = struct_type(record_no=LongType(), csv_text=TEXT)
SPEND_SNAPSHOTS_SCHEMA = struct_type(
    snapshot_date=DateType(), spend_date=DateType(), channel=TEXT, spend=AMOUNT
)
SPEND_FILE_SCHEMA = struct_type(date=DateType(), channel=TEXT, spend=AMOUNT)
CHANNEL_MAP_SCHEMA = struct_type(type_uri=TEXT, channel=TEXT)

# The fields of a headerless CSV export record, in file order.
EXPORT_FIELDS = (
    "row_index",
    "event_kind",
    "created_at",
    "created_by",
    "payload.uri",
    "payload.form_entries",
    "payload.scheduled_event.uri",
    "payload.scheduled_event.event_type",
    "payload.scheduled_event.start_time",
    "payload.scheduled_event.event_memberships",
    "raw_body",
    "channel",
    "date",
    "spend",
)
