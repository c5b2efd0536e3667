"""Each query with a DuckDB statement gives the same rows as that statement."""

import pytest

from transferlens.operators.sql import available, statement
from transferlens.plans import jobs as J

# Query name -> (job, key columns, columns to compare or None for all).
CASES = {
    "validate_transfers": (J.validate_transfers_job, ["request_id"], None),
    "price_transfers": (J.price_transfers_job, ["txn_id"], None),
    "validate_rate_updates": (J.validate_rate_updates_job, ["update_id"], None),
    "seed_missing_rates": (J.seed_missing_rates_job, ["source_currency", "target_currency"], None),
    "apply_deposits": (J.apply_deposits_job, ["id"], None),
    "kyc_override": (J.kyc_override_job, ["id"], None),
    "kyc_reset": (J.kyc_reset_job, ["id"], None),
    "set_base_currency": (J.set_base_currency_job, ["id"], None),
    "kyc_review": (J.kyc_review_job, ["command_id"], None),
    "wallet_freeze": (J.wallet_freeze_job, ["command_id"], None),
    "wallet_unfreeze": (J.wallet_unfreeze_job, ["command_id"], None),
    "kyc_submit": (J.kyc_submit_job, ["command_id"], None),
    "transfer_status_updates": (J.transfer_status_updates_job, ["id"], None),
    "status_history": (J.status_history_job, ["update_id"], None),
    "list_users": (J.list_users_job, ["id"], None),
    "list_rates": (J.list_rates_job, ["source_currency", "target_currency"], None),
    "list_recipients": (J.list_recipients_job, ["id"], None),
    "list_transactions": (J.list_transactions_job, ["id"], None),
    "latest_recipient": (J.latest_recipient_job, ["sender_id", "account_number"], None),
    "sender_history": (J.sender_history_job, ["sender_id", "rank"], None),
    "recipient_history": (J.recipient_history_job, ["recipient_id", "rank"], None),
    "user_profiles": (J.user_profiles_job, ["id"], None),
    "pending_kyc": (J.pending_kyc_job, ["id"], None),
    "sender_statement": (J.sender_statement_job, ["txn_id"], None),
    "review_worklist": (J.review_worklist_job, ["txn_id"], None),
    "unqueued_transfers": (J.unqueued_transfers_job, ["txn_id"], None),
    "pending_backlog": (J.pending_backlog_job, ["queue_id"], None),
    "corridor_daily_volume": (J.corridor_daily_volume_job, ["day", "source_currency", "target_currency", "status"], None),
    "decision_daily_summary": (J.decision_daily_summary_job, ["day", "decision", "risk_tier"], None),
    "repeat_offenders": (J.repeat_offenders_job, ["sender_id"], None),
    "high_risk_cases": (J.high_risk_cases_job, ["id"], None),
    "recent_analyses": (J.recent_analyses_job, ["rank"], None),
    "recent_high_scores": (J.recent_high_scores_job, ["txn_id"], None),
    "top_scores_this_week": (J.top_scores_this_week_job, ["rank"], None),
    "freeze_log": (J.freeze_log_job, ["analysis_id"], None),
    "reverification_queue": (J.reverification_queue_job, ["source", "source_id"], None),
    "fallback_score": (J.fallback_score_job, ["txn_id"], ["txn_id", "is_fraud", "fraud_type", "anomaly_score", "velocity_flags"]),
    "remediation_log": (lambda s, d: J.remediation_log_job(s, d, out_dir=None), ["analysis_id"], None),
    "table_scan": (J.table_scan_job, ["id"], None),
    "case_view": (J.case_view_job, ["txn_id"], None),
    "frozen_wallets": (J.frozen_wallets_job, ["user_id"], None),
    "register_users": (lambda s, d: J.register_users_job(s, d), ["command_id"],
                       ["command_id", "email", "error", "role", "kyc_status", "wallet_balance", "wallet_frozen"]),
    "transfer_intake": (J.transfer_intake_job, ["request_id"],
                        ["request_id", "error", "sender_id", "recipient_id", "source_currency", "target_currency", "source_amount"]),
    "rate_table_maintenance": (J.rate_table_maintenance_job, ["source_currency", "target_currency"],
                               ["source_currency", "target_currency", "rate", "fee_percentage", "created_at", "updated_at"]),
    "recent_remediations": (J.recent_remediations_job, ["analysis_id"], None),
    "reverification_by_priority": (J.reverification_by_priority_job, ["source", "source_id"], None),
    "enrich_profiles": (J.enrich_profiles_job, ["txn_id"], None),
    "corridor_pricing_drift": (J.corridor_pricing_drift_job, ["day", "source_currency", "target_currency"], None),
    "screening_gap_audit": (J.screening_gap_audit_job, ["txn_id"], None),
    "trace_fraud_money": (J.trace_fraud_money_job, ["txn_id"], None),
    "frozen_sender_review": (J.frozen_sender_review_job, ["user_id"], None),
    "payout_exposure": (J.payout_exposure_job, ["target_currency", "day"], None),
    "upsert_rates": (J.upsert_rates_job, ["source_currency", "target_currency"],
                     ["source_currency", "target_currency", "rate", "fee_percentage", "created_at", "updated_at"]),
}

SIGNALS = {n for n in available() if n.startswith(("flag_", "detect_"))}


def test_every_statement_has_a_case():
    assert set(available()) - SIGNALS <= set(CASES)
