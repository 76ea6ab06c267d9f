"""Explicit schemas of the operational tables.

Readers never infer a schema: batch scans and stream sources both use these.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, T, D, B = StringType(), IntegerType(), LongType(), TimestampType(), DateType(), BooleanType()
F = DoubleType()

SECURITY_LOG = _struct(
    ("ts", T), ("event_id", I), ("account", S), ("account_type", S), ("target_account", S),
    ("computer", S), ("workstation", S), ("ip_address", S), ("ip_port", S), ("status", S), ("sub_status", S),
)

SIGNIN_LOG = _struct(
    ("ts", T), ("upn", S), ("display_name", S), ("identity", S), ("app", S), ("client_app", S),
    ("result_type", S), ("ip_address", S), ("location", S), ("user_agent", S),
    ("status", _struct(("errorCode", I), ("failureReason", S))),
    ("device", _struct(("displayName", S), ("trustType", S), ("operatingSystem", S), ("browser", S))),
    ("place", _struct(("countryOrRegion", S), ("state", S), ("city", S))),
    ("auth_details", S), ("policies", S), ("networks", S),
)

MAIL_FLOW = _struct(("message_id", S), ("ts", T), ("recipient", S), ("delivery_action", S))

FORWARDED_LOG = _struct(
    ("record_id", L), ("id", I), ("time_created", T), ("level", S), ("log_name", S),
    ("machine_name", S), ("messages", S), ("provider", S), ("task", S),
)

WAIT_SAMPLES = _struct(
    ("server", S), ("sample_time", T), ("wait_type", S), ("waiting_tasks", L), ("wait_ms", L),
    ("max_wait_ms", L), ("signal_wait_ms", L),
)

WAIT_TYPES = _struct(("wait_type", S), ("category", S), ("ignorable", I))

FILE_SAMPLES = _struct(
    ("check_date", T), ("server", S), ("database_id", I), ("file_id", I), ("database", S),
    ("logical_name", S), ("type_desc", S), ("physical_name", S), ("size_mb", L), ("stall_read_ms", L),
    ("reads", L), ("bytes_read", L), ("stall_write_ms", L), ("writes", L), ("bytes_written", L),
)

LOGIN_HISTORY = _struct(
    ("login_time", T), ("logout_time", T), ("user_id", S), ("client", S), ("system_name", S), ("status", S),
)

REPORT_RUNS = _struct(
    ("order_no", L), ("report_name", S), ("client", S), ("user_id", S), ("description", S), ("printer", S),
    ("server_queue", S), ("status", S), ("outcome", I), ("order_date", T), ("invoke_time", T),
    ("date_started", T), ("date_ended", T),
)

DIRECTORY_USERS = _struct(
    ("sam", S), ("upn", S), ("dn", S), ("manager_dn", S), ("display_name", S), ("mail", S), ("title", S),
    ("department", S), ("office", S), ("company_code", S), ("employment_status", S), ("offboard_stage", S),
    ("leave_date_text", S), ("enabled", B), ("hidden", B), ("created", T), ("expires", T),
    ("last_working_date", D), ("proxy_addresses", ArrayType(S)),
)

GROUP_LINKS = _struct(("group_id", S), ("member_id", S), ("member_type", S))

WORKER_RECORDS = _struct(
    ("worker_id", S), ("user_id", S), ("effective_date", D), ("last_day_of_work", D),
    ("termination_date", D), ("end_employment_date", D), ("contract_end_date", D),
)

DEVICES = _struct(
    ("managed_id", S), ("device_id", S), ("name", S), ("user_id", S), ("agent", S), ("compliance_state", S),
    ("enrolled", T), ("last_sync", T),
)

PERF_COUNTERS = _struct(
    ("ts", T), ("computer", S), ("object_name", S), ("counter_name", S), ("instance_name", S), ("value", F),
)

ERROR_LOG = _struct(("server", S), ("file_name", S), ("line_no", L), ("line", S))

HOST_EVENTS = _struct(
    ("ts", T), ("computer", S), ("source", S), ("event_id", I), ("event_data", S), ("description", S),
)

TABLES = {
    "security_log": SECURITY_LOG,
    "signin_log": SIGNIN_LOG,
    "mail_flow": MAIL_FLOW,
    "forwarded_log": FORWARDED_LOG,
    "wait_samples": WAIT_SAMPLES,
    "wait_types": WAIT_TYPES,
    "file_samples": FILE_SAMPLES,
    "login_history": LOGIN_HISTORY,
    "report_runs": REPORT_RUNS,
    "directory_users": DIRECTORY_USERS,
    "group_links": GROUP_LINKS,
    "worker_records": WORKER_RECORDS,
    "devices": DEVICES,
    "perf_counters": PERF_COUNTERS,
    "error_log": ERROR_LOG,
    "host_events": HOST_EVENTS,
}
