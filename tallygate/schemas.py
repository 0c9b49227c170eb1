"""Table schemas and the status values used by the registries."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampType()

# Status comparisons are case-sensitive, so the mixed casing must be preserved.
PENDING = "PENDING"
APPROVED = "APPROVED"
REJECTED = "REJECTED"
READY_FOR_BUSINESS = "ready_for_business"
PUBLISHED = "published"

# Approval stages: the SQL is reviewed first, then the draft report.
SQL_STAGE = "sql"
REPORT_STAGE = "report"

# Known payment types in the feed. Any other spelling is treated as a separate type.
PAYMENT = "PAYMENT"
CASH_OUT = "CASH_OUT"
CASH_IN = "CASH_IN"
TRANSFER = "TRANSFER"
DEBIT = "DEBIT"
PAYMENT_TYPES = (PAYMENT, CASH_OUT, CASH_IN, TRANSFER, DEBIT)

GOLD_TABLE = "customer_enriched"
ACCOUNT_COLUMNS = ("nameorig", "namedest")


def build_schema(*fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from ``fields`` followed by one nullable field per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in column_types.items())]
    )


SOURCE_FIELDS = build_schema(
    step=INT,
    type=STRING,
    amount=DOUBLE,
    isfraud=INT,
    oldbalanceorg=DOUBLE,
    newbalanceorig=DOUBLE,
    oldbalancedest=DOUBLE,
    newbalancedest=DOUBLE,
    nameorig=STRING,
    namedest=STRING,
    isflaggedfraud=INT,
)

# The feed has no payment ID, so these columns form the deduplication key (compared null-safely).
PAYMENT_KEY_COLUMNS = tuple(
    name for name in SOURCE_FIELDS.names if name != "isflaggedfraud"
)

BRONZE = build_schema(StructField("row_id", LONG), *SOURCE_FIELDS, landed_at=TIMESTAMP)
SILVER = build_schema(
    *(field for field in BRONZE if field.name not in ACCOUNT_COLUMNS),
    accounttype=STRING,
    date=DATE
)
GOLD = build_schema(*SILVER, fraud_flag=INT)

DELIVERED_LINES = build_schema(file_name=STRING, line_no=LONG, line=STRING)
QUARANTINE = build_schema(*DELIVERED_LINES, reason=STRING, bad_column=STRING)

DEFINITION = build_schema(
    report_name=STRING,
    description=STRING,
    natural_language=STRING,
    dimensions=STRING_ARRAY,
    measures=STRING_ARRAY,
    filters=STRING,
    export_format=STRING,
    dashboard=STRING,
    widget_title=STRING,
    certify=BOOLEAN,
    notify=STRING_ARRAY,
)
DEFINITION_ENTRIES = build_schema(StructField("pos", LONG), *DEFINITION)
DEFINITION_FILES = build_schema(
    file_id=LONG, team=STRING, uploaded_at=TIMESTAMP, content=STRING
)

MODEL_REPLIES = build_schema(
    reply_id=LONG,
    report_name=STRING,
    requested_at=TIMESTAMP,
    reply=STRING,
    error_text=STRING,
)

SQL_CANDIDATES = build_schema(
    id=STRING,
    report_name=STRING,
    prompt=STRING,
    generated_sql=STRING,
    status=STRING,
    created_by=STRING,
    created_at=TIMESTAMP,
    updated_by=STRING,
    updated_at=TIMESTAMP,
    reviewed_by=STRING,
    reviewed_at=TIMESTAMP,
    published_at=TIMESTAMP,
    notes=STRING,
)

REPORT_CANDIDATES = build_schema(
    id=STRING,
    report_name=STRING,
    report_owner=STRING,
    status=STRING,
    view_name=STRING,
    export_format=STRING,
    widget_title=STRING,
    filters=STRING,
    report_sql=STRING,
    draft_manifest_path=STRING,
    report_url=STRING,
    dashboard=STRING,
    notify=STRING_ARRAY,
    certify=BOOLEAN,
    created_at=TIMESTAMP,
    reviewed_at=TIMESTAMP,
    reviewed_by=STRING,
    published_at=TIMESTAMP,
)

REVIEW_DECISIONS = build_schema(
    id=STRING, stage=STRING, status=STRING, reviewed_by=STRING, decided_at=TIMESTAMP
)

STORED_FILES = build_schema(path=STRING, content=BINARY, modified_at=TIMESTAMP)
STORED_MANIFESTS = build_schema(
    manifest_id=LONG, path=STRING, content=STRING, modified_at=TIMESTAMP
)

DRAFT_DIFFERENCES = build_schema(
    id=STRING, change=STRING, old_line=STRING, new_line=STRING
)

VIEW_SNAPSHOTS = build_schema(
    ai_id=STRING,
    snapshot_at=TIMESTAMP,
    report_name=STRING,
    view_name=STRING,
    ddl=STRING,
    has_definition=BOOLEAN,
    metadata=STRING,
)

ARTIFACT = build_schema(type=STRING, path=STRING, sha256=STRING, files_url=STRING)
MANIFEST = build_schema(
    id=STRING,
    report_name=STRING,
    export_format=STRING,
    row_count=LONG,
    generated_at=STRING,
    owner=STRING,
    filters=STRING,
    sql=STRING,
    artifacts=ArrayType(ARTIFACT),
)

OUTBOX = build_schema(
    id=STRING,
    report_name=STRING,
    recipients=STRING_ARRAY,
    subject=STRING,
    body=STRING,
    report_url=STRING,
)

FAILURES = build_schema(job=STRING, subject=STRING, error=STRING, recorded_at=TIMESTAMP)
