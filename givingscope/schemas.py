"""Explicit schemas of the input tables and of the warehouse tables the jobs write.

Inputs are read with these schemas instead of inferring them, so a changed export is an
error at the scan and not a silent type change further down.
"""

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
B = T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROFILE_COLUMNS = [
    "donor_type",
    "family_name",
    "email",
    "address_line_1",
    "address_line_2",
    "city",
    "state",
    "postal_code",
    "country",
]

GIFT_COLUMNS = ["trans_date", "family_name", "recurring", "description", "amount", "currency_type"]

DONOR_RECORDS = _struct(*[(c, S) for c in PROFILE_COLUMNS], ("file_name", S))

GIFT_RECORDS = _struct(
    ("trans_date", S),
    ("family_name", S),
    ("recurring", S),
    ("description", S),
    ("amount", D),
    ("currency_type", S),
    ("file_name", S),
)

NAME_LOOKUP = _struct(
    ("raw_name", S),
    ("canonical_name", S),
    ("reason", S),
    ("raw_email", S),
    ("payment_type", S),
)

LOCATION_HINTS = _struct(("rule_no", L), ("keyword", S), ("city", S), ("state", S), ("country", S))

STAGE_FILES = _struct(
    ("file_name", S),
    ("stage", S),
    ("size_bytes", L),
    ("last_modified", TS),
    ("etag", S),
)

LOAD_MANIFEST = _struct(("file_name", S), ("last_modified", TS), ("loaded_at", TS))

NAME_PATTERNS = _struct(("rule_no", L), ("match_on", S), ("old_name", S), ("pattern", S), ("new_name", S))

MAIL_EVENTS = _struct(("email", S), ("campaign", S), ("event", S), ("event_ts", TS))

INPUT_TABLES = {
    "donor_records": DONOR_RECORDS,
    "gift_records": GIFT_RECORDS,
    "name_lookup": NAME_LOOKUP,
    "location_hints": LOCATION_HINTS,
    "stage_files": STAGE_FILES,
    "load_manifest": LOAD_MANIFEST,
    "name_patterns": NAME_PATTERNS,
    "mail_events": MAIL_EVENTS,
}

# Warehouse tables of the load and normalisation steps.
DONORS_RAW = _struct(*[(c, S) for c in PROFILE_COLUMNS])
TRANSACTIONS_RAW = _struct(
    ("trans_date", S),
    ("family_name", S),
    ("recurring", S),
    ("description", S),
    ("amount", D),
    ("currency_type", S),
)

METRIC_FIELDS = [
    ("monetary", D),
    ("frequency", L),
    ("donation_start_date", TS),
    ("last_donation_date", TS),
    ("mean_amount", D),
    ("med_amount", D),
    ("max_amount", D),
    ("min_amount", D),
    ("is_recurring", B),
    ("recency", I),
]

# Declared column types of the donor base metrics model.
DONOR_BASE_METRICS = _struct(
    ("family_name", S),
    *[(c, S) for c in PROFILE_COLUMNS if c != "family_name"],
    *METRIC_FIELDS,
)

DONOR_BEHAVIORAL_FEATURES = _struct(
    *[(f.name, f.dataType) for f in DONOR_BASE_METRICS.fields],
    ("median_recent_interval", D),
    ("is_monthly", B),
)

DONOR_SEGMENTATION_RFM = _struct(
    *[(f.name, f.dataType) for f in DONOR_BEHAVIORAL_FEATURES.fields],
    ("segment", S),
    ("r_score", I),
    ("f_score", I),
    ("m_score", I),
    ("rfm_score", S),
)
