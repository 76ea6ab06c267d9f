"""Command line: run reports over a folder of tables and write their results.

    python -m opsanalytics list
    python -m opsanalytics run failed_logons_per_hour wait_deltas --tables /data/ops --out /data/reports \\
        [--as-of "2026-04-01 00:00:00"] [--format parquet|csv|json] [--master local[8]]
"""

from __future__ import annotations

import argparse
import os
import sys

from opsanalytics.plans import (
    directory,
    erp,
    events,
    hostevents,
    identity,
    inventory,
    loads,
    monitoring,
    security,
    servers,
    signins,
)
from opsanalytics.session import AS_OF_CONF, build_session
from opsanalytics.streaming import jobs as streams

REPORTS = {
    "failed_logons_per_hour": security.failed_logons_per_hour_job,
    "failed_logon_reasons": security.failed_logon_reasons_job,
    "kerberos_failures": security.kerberos_failures_job,
    "ntlm_failures": security.ntlm_failures_job,
    "account_timeline": security.account_timeline_job,
    "risky_kerberos_ports": security.risky_kerberos_ports_job,
    "dormant_accounts": security.dormant_accounts_job,
    "computer_last_user": security.computer_last_user_job,
    "office_users_per_day": signins.office_users_per_day_job,
    "office_users_per_day_approx": signins.office_users_per_day_approx_job,
    "users_per_network": signins.users_per_network_job,
    "auth_method_trend": signins.auth_method_trend_job,
    "report_only_policy_failures": signins.report_only_policy_failures_job,
    "legacy_auth_details": signins.legacy_auth_details_job,
    "legacy_auth_users": signins.legacy_auth_users_job,
    "legacy_auth_protocols": signins.legacy_auth_protocols_job,
    "describe_events": events.describe_events_job,
    "search_event_messages": events.search_event_messages_job,
    "error_event_hourly": events.error_event_hourly_job,
    "forwarded_event_ingest": events.forwarded_event_ingest_job,
    "abnormal_mail_flow": events.abnormal_mail_flow_job,
    "file_io_deltas": monitoring.file_io_deltas_job,
    "file_io_summary": monitoring.file_io_summary_job,
    "file_io_baseline": monitoring.file_io_baseline_job,
    "wait_deltas": monitoring.wait_deltas_job,
    "restart_aware_wait_deltas": monitoring.restart_aware_wait_deltas_job,
    "wait_baseline": monitoring.wait_baseline_job,
    "wait_snapshot_replace": monitoring.wait_snapshot_replace_job,
    "fleet_union": monitoring.fleet_union_job,
    "logins_per_quarter_hour": erp.logins_per_quarter_hour_job,
    "activity_vs_baseline": erp.activity_vs_baseline_job,
    "session_daily_stats": erp.session_daily_stats_job,
    "report_runtime_stats": erp.report_runtime_stats_job,
    "report_stats_daily_append": erp.report_stats_daily_append_job,
    "printer_usage": erp.printer_usage_job,
    "printer_job_detail": erp.printer_job_detail_job,
    "stalled_report_orders": erp.stalled_report_orders_job,
    "stalled_queues": erp.stalled_queues_job,
    "report_queue_pivot": erp.report_queue_pivot_job,
    "round_to_month": erp.round_to_month_job,
    "workdays_per_month": erp.workdays_per_month_job,
    "top_expensive_queries": erp.top_expensive_queries_job,
    "transitive_members": directory.transitive_members_job,
    "nested_group_cycles": directory.nested_group_cycles_job,
    "group_member_attributes": directory.group_member_attributes_job,
    "user_manager_feed": directory.user_manager_feed_job,
    "rule_based_groups": directory.rule_based_groups_job,
    "clean_display_names": directory.clean_display_names_job,
    "leave_date_parse": directory.leave_date_parse_job,
    "address_list_plan": directory.address_list_plan_job,
    "mail_domain_migration": directory.mail_domain_migration_job,
    "hr_expiry_plan": directory.hr_expiry_plan_job,
    "offboarding_plan": directory.offboarding_plan_job,
    "access_removal_plan": directory.access_removal_plan_job,
    "mail_address_plan": directory.mail_address_plan_job,
    "inactive_computers": inventory.inactive_computers_job,
    "os_inventory": inventory.os_inventory_job,
    "file_type_counts": inventory.file_type_counts_job,
    "mfa_user_details": inventory.mfa_user_details_job,
    "mfa_summary": inventory.mfa_summary_job,
    "counter_baseline": monitoring.counter_baseline_job,
    "error_log_hourly": monitoring.error_log_hourly_job,
    "disk_free_trend": servers.disk_free_trend_job,
    "weak_certificate_mappings": hostevents.weak_certificate_mappings_job,
    "password_protection_audit": hostevents.password_protection_audit_job,
    "agent_job_failures": hostevents.agent_job_failures_job,
    "stale_devices": identity.stale_devices_job,
    "group_sync_plan": directory.group_sync_plan_job,
    "external_account_plan": directory.external_account_plan_job,
    "external_account_owners": identity.external_account_owners_job,
    "account_mentions": hostevents.account_mentions_job,
    "event_field_catalog": hostevents.event_field_catalog_job,
    "lockout_sources": security.lockout_sources_job,
    "failed_logon_trend": security.failed_logon_trend_job,
    "client_support_status": servers.client_support_status_job,
    "volume_free_space": servers.volume_free_space_job,
    "disk_full_forecast": servers.disk_full_forecast_job,
    "session_concurrency": erp.session_concurrency_job,
    "wait_series_hourly": monitoring.wait_series_hourly_job,
    "collection_lag": monitoring.collection_lag_job,
    "mail_fix_audit": loads.mail_fix_audit_job,
    "security_log_load": loads.security_log_load_job,
    "signin_log_flatten": loads.signin_log_flatten_job,
    "inventory_json_records": loads.inventory_json_records_job,
    "failed_logon_report_export": loads.failed_logon_report_export_job,
    "failed_logon_hourly_stream": streams.failed_logon_hourly_stream,
    "mail_flow_alert_stream": streams.mail_flow_alert_stream,
    "risky_kerberos_port_stream": streams.risky_kerberos_port_stream,
    "session_rollup_stream": streams.session_rollup_stream,
    "wait_delta_stream": streams.wait_delta_stream,
    "forwarded_event_stream_ingest": streams.forwarded_event_stream_ingest,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="opsanalytics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run reports and write their results")
    run.add_argument("reports", nargs="+", choices=sorted(REPORTS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="folder for the results, one sub-folder per report")
    run.add_argument("--as-of", help="reporting cut-off (UTC), e.g. '2026-04-01 00:00:00'")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    spark = build_session(args.master or os.environ.get("SPARK_MASTER", "local[*]"))
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    for name in args.reports:
        df = REPORTS[name](spark, args.tables)
        target = os.path.join(args.out, name)
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(target)
        elif args.format == "json":
            writer.json(target)
        else:
            writer.parquet(target)
        print(f"{name}: {target}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
