"""Names of the jobs, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cedolino.plans import accounting, analytics, closing, exports, issuing, reconciling, redeeming, reports, tills, updating, yearend
from cedolino.streaming import ledger_streams, scan_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    # reports
    "voucher_register": reports.voucher_register,
    "accounting_summary": reports.accounting_summary,
    "prepare_payments": reports.prepare_payments,
    "merchant_activity": reports.merchant_activity,
    "merchant_extracts": reports.merchant_extracts,
    "unmatched_payments": reports.unmatched_payments,
    "merchant_payout": reports.merchant_payout,
    "register_corrections": reports.register_corrections,
    # exported searches
    "import_ledger_pages": exports.import_ledger_pages,
    "refused_pages": exports.refused_pages,
    "export_coverage": exports.export_coverage,
    "close_period": closing.close_period,
    "reconcile_exports": reconciling.reconcile_exports,
    # issuing
    "load_tariffs": issuing.load_tariffs,
    "load_roster": issuing.load_roster,
    "count_students": issuing.count_students,
    "student_directory": issuing.student_directory,
    "merchant_directory": issuing.merchant_directory,
    "entitlements": issuing.entitlements,
    "student_funding": issuing.student_funding,
    "merchant_funding": issuing.merchant_funding,
    "funding_requirement": issuing.funding_requirement,
    "attach_merchants": issuing.attach_merchants,
    "render_policies": issuing.render_policies,
    "issue_vouchers": issuing.issue_vouchers,
    "assign_accounts": issuing.assign_accounts,
    "issue_programme": issuing.issue_programme,
    "issue_programme_outputs": issuing.issue_programme_outputs,
    "update_programme": updating.update_programme,
    # redeeming and audits
    "to_micro": redeeming.to_micro,
    "validate_requests": redeeming.validate_requests,
    "drop_repeat_scans": redeeming.drop_repeat_scans,
    "decode_payloads": redeeming.decode_payloads,
    "build_payments": redeeming.build_payments,
    "refused_scans": redeeming.refused_scans,
    "forged_vouchers": redeeming.forged_vouchers,
    "scan_policies": redeeming.scan_policies,
    "policy_verdict": redeeming.policy_verdict,
    "probe_payments": redeeming.probe_payments,
    "classify_rejection": redeeming.classify_rejection,
    "terminal_error_rates": redeeming.terminal_error_rates,
    "confirmation_receipts": redeeming.confirmation_receipts,
    "payload_roundtrip_audit": redeeming.payload_roundtrip_audit,
    "policy_audit": redeeming.policy_audit,
    "issuance_exceptions": redeeming.issuance_exceptions,
    "signed_program_check": redeeming.signed_program_check,
    # accounting
    "account_balances": accounting.account_balances,
    "running_balance": accounting.running_balance,
    "settle_requests": accounting.settle_requests,
    "close_tills": tills.close_tills,
    "close_year": yearend.close_year,
    "funding_reconciliation": accounting.funding_reconciliation,
    "confirmation_status": accounting.confirmation_status,
    "batch_cutoff": accounting.batch_cutoff,
    "resume_funding": accounting.resume_funding,
    "write_resume_run": accounting.resume_run,
    "trace_payments": accounting.trace_payments,
    "money_flows": accounting.money_flows,
    "remaining_entitlement": accounting.remaining_entitlement,
    "dormant_vouchers": accounting.dormant_vouchers,
    "suspected_double_payments": accounting.suspected_double_payments,
    "landing_delay_report": accounting.landing_delay_report,
    # analytics
    "programme_dashboard": analytics.programme_dashboard,
    "spend_by_class": analytics.spend_by_class,
    "merchant_monthly_statement": analytics.merchant_monthly_statement,
    "spend_rollup": analytics.spend_rollup,
    "approx_distinct_payers": analytics.approx_distinct_payers,
    "approx_amount_quantiles": analytics.approx_amount_quantiles,
    "approx_top_merchants": analytics.approx_top_merchants,
    "fund_flow_hops": analytics.fund_flow_hops,
    # streams (run to the end of the available input, then read back)
    "land_ledger": ledger_streams.land_ledger,
    "stream_register": ledger_streams.stream_register,
    "stream_merchant_daily_totals": ledger_streams.stream_merchant_daily_totals,
    "stream_unknown_sender_alerts": ledger_streams.stream_unknown_sender_alerts,
    "stream_drop_repeats": scan_streams.stream_drop_repeats,
    "stream_authorize": scan_streams.stream_authorize,
    "stream_settle": scan_streams.stream_settle,
    "stream_confirmations": scan_streams.stream_confirmations,
}

STREAMS = frozenset(n for n in JOBS if n == "land_ledger" or n.startswith("stream_"))


def run_job(spark: SparkSession, name: str, tables: str, **params) -> DataFrame:
    """Build the plan of job ``name`` over the tables in ``tables``."""
    return JOBS[name](spark, tables, **params)
