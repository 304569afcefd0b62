"""Declared schemas and fixed vocabularies of the call log."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw call log as it lands: 14 source columns plus the landing time.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("call_date", T.StringType()),
        T.StructField("call_time", T.StringType()),
        T.StructField("call_duration", T.StringType()),
        T.StructField("call_status", T.StringType()),
        T.StructField("sip_response_code", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("agent_id", T.StringType()),
        T.StructField("voicebot_flow", T.StringType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("call_disposition", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Cleaned, feature-enriched call table (26 columns).
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("call_date", T.DateType()),
        T.StructField("call_time", T.StringType()),
        T.StructField("call_duration", T.DoubleType()),
        T.StructField("call_status", T.StringType()),
        T.StructField("sip_response_code", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("agent_id", T.StringType()),
        T.StructField("voicebot_flow", T.StringType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("call_disposition", T.StringType()),
        T.StructField("call_datetime", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("duration_min", T.DoubleType()),
        T.StructField("time_bucket", T.StringType()),
        T.StructField("is_success", T.IntegerType()),
        T.StructField("is_repeat", T.IntegerType()),
        T.StructField("call_count", T.LongType()),
        T.StructField("repeat_caller", T.IntegerType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Call statuses in their declared order; reports sort statuses this way.
STATUSES = ["Completed", "Failed", "Dropped", "Transferred", "Voicemail"]
# Call types in their declared order.
CALL_TYPES = ["Inbound", "Outbound", "Callback"]
# Placeholder agent for calls no human took.
NO_AGENT = "NO_AGENT"

# Descriptions of the SIP response codes named in the SIP report; any other
# code is described as "Other".
SIP_DESCRIPTIONS = {
    200: "OK / Success",
    302: "Redirect",
    408: "Request Timeout",
    480: "Temporarily Unavailable",
    486: "Busy Here",
    487: "Request Terminated",
    500: "Server Internal Error",
    503: "Service Unavailable",
}

# Day-part bands by hour of call start: (name, last hour of the band).
TIME_BUCKETS = [
    ("Late Night", 5),
    ("Morning", 11),
    ("Afternoon", 16),
    ("Evening", 20),
    ("Night", 23),
]

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# The twelve model features, in model order.
FEATURES = [
    "hour",
    "day_of_week",
    "time_bucket",
    "is_weekend",
    "call_type",
    "language",
    "voicebot_flow",
    "city",
    "sip_response_code",
    "call_count",
    "repeat_caller",
    "month",
]
# Text features coded as ordinal integers before modelling.
TEXT_FEATURES = ["day_of_week", "time_bucket", "call_type", "language", "voicebot_flow", "city", "month"]

# Text length limits of the call table (characters).
MAX_LENGTHS = {
    "call_id": 20,
    "customer_id": 15,
    "agent_id": 15,
    "language": 20,
    "city": 50,
    "state": 50,
    "voicebot_flow": 50,
    "call_disposition": 50,
}
REQUIRED_COLUMNS = [
    "call_id",
    "customer_id",
    "call_date",
    "call_time",
    "call_status",
    "sip_response_code",
    "city",
    "state",
    "call_type",
]
