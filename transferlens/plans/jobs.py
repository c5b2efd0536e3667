"""One job per query: ``job(spark, data_dir)`` reads the service tables of a
data folder and returns the query's result as a DataFrame.

Jobs whose work includes writing (logs, snapshots, rejects) take
``out_dir``; when it is omitted they write under a new folder of the
session's shared checkpoint root, so every run leaves its outputs on shared
storage and never overwrites its inputs. A later job sees the result when
it is given both folders: ``job(spark, [data_dir, out_dir])``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlens.operators import accounts as A
from transferlens.operators import audits as AU
from transferlens.operators import enrich as E
from transferlens.operators import graph as G
from transferlens.operators import intake as IN
from transferlens.operators import investigate as Q
from transferlens.operators import live as LV
from transferlens.operators import lookups as L
from transferlens.operators import pricing as P
from transferlens.operators import remediation as R
from transferlens.operators import reports as RP
from transferlens.operators import rules as RU
from transferlens.operators import scoring as SC
from transferlens.operators import signals as S
from transferlens.operators import replay
from transferlens.operators.exposure import payout_exposure
from transferlens.operators.freeze_impact import freeze_impact
from transferlens.operators.history_rank import amount_against_history
from transferlens.operators.loops import money_loops
from transferlens.operators.names import account_name_mismatches
from transferlens.plans import screening as SCR
from transferlens.plans.scorers import by_recorded_replies, by_rules
from transferlens.session import staged, work_dir
from transferlens.sources import sinks
from transferlens.sources.bulk_csv import bulk_csv_read
from transferlens.sources.tables import Tables, table_scan

# The reporting instant the stock investigator questions are asked at.
DEFAULT_AS_OF = "2025-03-30 12:00:00"


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or work_dir(spark, job)


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _finish(res: DataFrame, out: str, name: str = "results") -> DataFrame:
    """Write a job's result next to its other outputs, free the cached input and return the written table."""
    path = sinks.snapshot_path(out, name)
    res.write.parquet(path)
    res.unpersist()
    return res.sparkSession.read.parquet(path)


# Scans and lookups ----------------------------------------------------------

def table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfers table with its declared schema and lower-case names."""
    return table_scan(spark, data_dir, "transfers")


def user_profiles_job(spark, data_dir):
    return L.user_profiles(_t(spark, data_dir).users)


def pending_kyc_job(spark, data_dir):
    return L.pending_kyc(_t(spark, data_dir).users)


def list_users_job(spark, data_dir):
    return L.list_users(_t(spark, data_dir).users)


def payees_of_senders_job(spark, data_dir):
    """Payees of everyone who uploads payout files, who need the payee ids for them."""
    t = _t(spark, data_dir)
    return L.payees_of(t.recipients, t.bulk_uploads)


def list_rates_job(spark, data_dir):
    return L.list_rates(_t(spark, data_dir).exchange_rates)


def list_recipients_job(spark, data_dir):
    return L.list_recipients(_t(spark, data_dir).recipients)


def list_transactions_job(spark, data_dir, sender_id: int | None = None):
    return L.list_transactions(_t(spark, data_dir).transfers, sender_id)


def latest_recipient_job(spark, data_dir):
    return L.latest_recipient(_t(spark, data_dir).recipients)


def sender_history_job(spark, data_dir, n: int = 20):
    t = _t(spark, data_dir)
    return L.sender_history(t.transfers, t.recipients, n)


def recipient_history_job(spark, data_dir, n: int = 20):
    t = _t(spark, data_dir)
    return L.recipient_history(t.transfers, t.users, n)


def sender_statement_job(spark, data_dir):
    t = _t(spark, data_dir)
    return L.sender_statement(t.transfers, t.recipients)


def review_worklist_job(spark, data_dir):
    return L.review_worklist(_t(spark, data_dir).transfers)


def normalize_risk_lists_job(spark, data_dir):
    return L.normalize_risk_lists(_t(spark, data_dir).transfers)


def risk_breakdown_job(spark, data_dir):
    return L.risk_breakdown(_t(spark, data_dir).transfers)


def unqueued_transfers_job(spark, data_dir):
    t = _t(spark, data_dir)
    return L.unqueued_transfers(t.transfers, t.transfer_queue)


def pending_backlog_job(spark, data_dir):
    return L.pending_backlog(_t(spark, data_dir).transfer_queue)


# Pricing and rates ------------------------------------------------------------

def price_transfers_job(spark, data_dir):
    t = _t(spark, data_dir)
    return P.price_transfers(t.transfers, t.users, t.recipients, t.exchange_rates)


def validate_transfers_job(spark, data_dir):
    t = _t(spark, data_dir)
    return P.validate_transfers(t.transfer_requests, t.users, t.recipients, t.exchange_rates)


def validate_rate_updates_job(spark, data_dir):
    return P.validate_rate_updates(_t(spark, data_dir).rate_updates)


def upsert_rates_job(spark, data_dir):
    t = _t(spark, data_dir)
    return P.upsert_rates(t.exchange_rates, t.rate_updates)


def rate_table_maintenance_job(spark, data_dir, out_dir: str | None = None):
    t = _t(spark, data_dir)
    table, rejected = P.rate_table_maintenance(t.exchange_rates, t.rate_updates)
    out = _out(spark, out_dir, "rate_table_maintenance")
    new = sinks.write_snapshot(table, sinks.snapshot_path(out, "exchange_rates"))
    sinks.append_new(rejected, sinks.out_path(out, "rejected_rate_updates"), ["update_id"])
    return new


def seed_missing_rates_job(spark, data_dir):
    return P.seed_missing_rates(_t(spark, data_dir).exchange_rates)


# Intake ------------------------------------------------------------------------

def assign_references_job(spark, data_dir):
    t = _t(spark, data_dir)
    return IN.assign_references(t.transfer_requests, t.transfers)


def _known_transfers(spark, t, out: str):
    """Ids and references in use: those of the stored transfers and those that earlier intakes wrote to ``out``."""
    known, written = t.transfers.select("id", "reference_number"), sinks.out_path(out, "transfers")
    return known.unionByName(spark.read.parquet(written).select("id", "reference_number")) if sinks._exists(spark, written) else known


def transfer_intake_job(spark, data_dir, out_dir: str | None = None):
    t = _t(spark, data_dir)
    out = _out(spark, out_dir, "transfer_intake")
    known = _known_transfers(spark, t, out)
    # Written, as the ids would follow the rows appended below if they were worked out again.
    res = staged(IN.transfer_intake(t.transfer_requests, t.users, t.recipients, t.exchange_rates, known), "intake")
    ok = res.filter(F.col("error").isNull())
    ledger = sinks.out_path(out, "intake_ledger")
    new_rows = ok
    if sinks._exists(spark, ledger):
        new_rows = ok.join(spark.read.parquet(ledger).select("request_id"), "request_id", "left_anti")
    transfers_new = IN.new_transfer_rows(new_rows, "at")
    sinks.append_new(transfers_new, sinks.out_path(out, "transfers"), ["id"])
    sinks.append_new(IN.queue_enqueue(transfers_new, t.transfer_queue), sinks.out_path(out, "transfer_queue"), ["txn_id"])
    sinks.append_new(res.filter(F.col("error").isNotNull()).select("request_id", "sender_id", "recipient_id", "source_amount", "error"),
                     sinks.out_path(out, "rejected_requests"), ["request_id"])
    sinks.append_new(ok.select("request_id", "txn_id"), ledger, ["request_id"])
    return _finish(res.drop("at"), out)


def bulk_csv_read_job(spark, data_dir):
    return bulk_csv_read(_t(spark, data_dir).bulk_uploads)


def validate_bulk_rows_job(spark, data_dir):
    t = _t(spark, data_dir)
    raw = bulk_csv_read(t.bulk_uploads)
    return IN.validate_bulk_rows(raw, t.users, t.recipients, t.exchange_rates).select(
        "upload_id", "row", "recipient_id", "source_amount", "error"
    )


def bulk_transfer_intake_job(spark, data_dir, out_dir: str | None = None):
    t = _t(spark, data_dir)
    res = IN.bulk_transfer_intake(t.bulk_uploads, t.users, t.recipients, t.exchange_rates).cache()
    out = _out(spark, out_dir, "bulk_transfer_intake")
    ledger = sinks.out_path(out, "bulk_ledger")
    fresh = res if not sinks._exists(spark, ledger) else res.join(spark.read.parquet(ledger), ["upload_id", "row"], "left_anti")
    new = staged(IN.bulk_new_transfers(fresh, t.bulk_uploads, t.users, t.recipients, _known_transfers(spark, t, out)), "bulk-transfers")
    rows = IN.new_transfer_rows(new, "uploaded_at")
    sinks.append_new(rows, sinks.out_path(out, "transfers"), ["id"])
    sinks.append_new(IN.queue_enqueue(rows, t.transfer_queue), sinks.out_path(out, "transfer_queue"), ["txn_id"])
    sinks.append_new(new.select("upload_id", "row"), ledger, ["upload_id", "row"])
    sinks.write_snapshot(IN.bulk_summary(res, t.bulk_uploads), sinks.snapshot_path(out, "bulk_summary"))
    return _finish(res, out)


def bulk_summary_job(spark, data_dir):
    t = _t(spark, data_dir)
    return IN.bulk_summary(IN.bulk_transfer_intake(t.bulk_uploads, t.users, t.recipients, t.exchange_rates), t.bulk_uploads)


def queue_enqueue_job(spark, data_dir, out_dir: str | None = None):
    t = _t(spark, data_dir)
    rows = IN.queue_enqueue(t.transfers, t.transfer_queue).cache()
    out = _out(spark, out_dir, "queue_enqueue")
    sinks.append_new(rows, sinks.out_path(out, "transfer_queue"), ["txn_id"])
    return _finish(rows, out)


def live_request_replay_job(spark, data_dir, out_dir: str | None = None):
    """Serve all logged changes and requests in order; writes the new tables, transfers and refusals."""
    t = _t(spark, data_dir)
    served, users, refused = LV.serve_requests(t.transfer_requests, t.account_commands, t.rate_updates, t.users, t.recipients, t.exchange_rates)
    served = staged(served, "served-requests")
    out = _out(spark, out_dir, "live_request_replay")
    rates, bad_updates = P.rate_table_maintenance(t.exchange_rates, t.rate_updates)
    sinks.write_snapshot(users, sinks.snapshot_path(out, "users"))
    sinks.write_snapshot(rates.select(*t.exchange_rates.columns), sinks.snapshot_path(out, "exchange_rates"))
    accepted = served.filter("fee IS NOT NULL").withColumn("status", F.when(F.col("error").isNull(), "FUNDED").otherwise("PENDING"))
    accepted = IN.with_new_keys(accepted, t.transfers)
    sinks.append_new(IN.new_transfer_rows(accepted, "at"), sinks.out_path(out, "transfers"), ["id"])
    sinks.append_new(refused, sinks.out_path(out, "rejected_commands"), ["command_id"])
    sinks.append_new(bad_updates, sinks.out_path(out, "rejected_rate_updates"), ["update_id"])
    sinks.append_new(served.filter("fee IS NULL").select("request_id", "sender_id", "recipient_id", "source_amount", "error"),
                     sinks.out_path(out, "rejected_requests"), ["request_id"])
    return served.select("request_id", "error", "exchange_rate", "fee", "target_amount", "balance_after")


# Accounts ----------------------------------------------------------------------

def register_users_job(spark, data_dir, out_dir: str | None = None):
    t = _t(spark, data_dir)
    res = A.register_users(t.users, t.account_commands).cache()
    out = _out(spark, out_dir, "register_users")
    sinks.append_new(A.new_user_rows(res), sinks.out_path(out, "users"), ["id"])
    return _finish(res.select("command_id", "email", "error", "user_id", "role", "kyc_status", "wallet_balance", "wallet_frozen"), out)


def apply_deposits_job(spark, data_dir, out_dir: str | None = None):
    t = _t(spark, data_dir)
    res, rejects = A.apply_deposits(t.users, t.account_commands)
    sinks.append_new(rejects, sinks.out_path(_out(spark, out_dir, "apply_deposits"), "rejected_deposits"), ["command_id"])
    return res


def kyc_submit_job(spark, data_dir):
    t = _t(spark, data_dir)
    return A.kyc_submit(t.users, t.account_commands)


def kyc_review_job(spark, data_dir):
    t = _t(spark, data_dir)
    return A.kyc_review(t.users, t.account_commands)


def kyc_override_job(spark, data_dir, out_dir: str | None = None):
    t = _t(spark, data_dir)
    res, rejects = A.kyc_override(t.users, t.account_commands)
    sinks.append_new(rejects, sinks.out_path(_out(spark, out_dir, "kyc_override"), "rejected_overrides"), ["command_id"])
    return res


def kyc_reset_job(spark, data_dir, out_dir: str | None = None):
    t = _t(spark, data_dir)
    res, rejects = A.kyc_reset(t.users, t.account_commands)
    sinks.append_new(rejects, sinks.out_path(_out(spark, out_dir, "kyc_reset"), "rejected_resets"), ["command_id"])
    return res


def wallet_freeze_job(spark, data_dir):
    t = _t(spark, data_dir)
    return A.wallet_freeze(t.users, t.account_commands)


def wallet_unfreeze_job(spark, data_dir):
    t = _t(spark, data_dir)
    return A.wallet_unfreeze(t.users, t.account_commands)


def set_base_currency_job(spark, data_dir, out_dir: str | None = None):
    t = _t(spark, data_dir)
    res, rejects = A.set_base_currency(t.users, t.account_commands)
    sinks.append_new(rejects, sinks.out_path(_out(spark, out_dir, "set_base_currency"), "rejected_commands"), ["command_id"])
    return res


def account_replay_job(spark, data_dir, out_dir: str | None = None):
    t = _t(spark, data_dir)
    snapshot, rejects = replay.account_replay(t.users, t.account_commands)
    out = _out(spark, out_dir, "account_replay")
    new = sinks.write_snapshot(snapshot, sinks.snapshot_path(out, "users"))
    sinks.append_new(rejects, sinks.out_path(out, "rejected_commands"), ["command_id"])
    return new.select("id", "kyc_status", "kyc_document_type", "kyc_document_number", "wallet_balance", "wallet_frozen", "base_currency")


def sender_state_audit_job(spark, data_dir, out_dir: str | None = None):
    """Transfers with their sender's account state at that moment; the states and their periods are written too."""
    t = _t(spark, data_dir)
    path = sinks.snapshot_path(_out(spark, out_dir, "sender_state_audit"), "account_states")
    states = sinks.write_snapshot(replay.account_states(staged(replay.judged_commands(t.users, t.account_commands), "judged-commands")), path)
    return replay.states_at_transfer(t.transfers, t.users, states)


def register_recipients_job(spark, data_dir, requests: DataFrame, out_dir: str | None = None):
    """Save the payees that ``requests`` ask for (a payee's columns, ``request_seq``, ``source_id`` and the time ``at``)."""
    res = staged(A.register_recipients(_t(spark, data_dir).recipients, requests), "payees")
    sinks.append_new(res.drop("source_id"), sinks.out_path(_out(spark, out_dir, "register_recipients"), "recipients"), ["id"])
    return res


def wallet_funding_job(spark, data_dir, requests: DataFrame, deposits: DataFrame, out_dir: str | None = None):
    """Pay for transfers from wallets and write the changed accounts and transfers.

    ``requests`` has ``txn_id``, ``sender_id``, ``at`` and ``cost_cents``;
    ``deposits`` the account commands that balances don't hold yet.
    """
    t = _t(spark, data_dir)
    outcomes, balances = A.wallet_funding(t.users, requests, deposits)
    out = _out(spark, out_dir, "wallet_funding")
    outcomes = sinks.write_snapshot(outcomes, sinks.snapshot_path(out, "funding_outcomes"))
    users = t.users.drop("wallet_balance").join(balances, "id").select(*t.users.columns)
    sinks.write_snapshot(users, sinks.changes_path(out, "users"))
    funded = outcomes.filter(F.col("outcome") == "FUNDED").select(F.col("txn_id").alias("id"), F.lit("FUNDED").alias("status"))
    transfers = t.transfers.drop("status").join(funded, "id").select(*t.transfers.columns)
    sinks.write_snapshot(transfers, sinks.changes_path(out, "transfers"))
    return outcomes


def transfer_status_updates_job(spark, data_dir, out_dir: str | None = None):
    t = _t(spark, data_dir)
    snap, rejects = A.transfer_status_updates(t.transfers, t.status_updates)
    out = _out(spark, out_dir, "transfer_status_updates")
    new = sinks.write_snapshot(snap, sinks.snapshot_path(out, "transfers"))
    sinks.append_new(rejects, sinks.out_path(out, "rejected_updates"), ["update_id"])
    return new.select("id", "status", "anomaly_score", "velocity_flags", "fraud_explanation", "fraud_evidence", "updated_at")


def status_history_job(spark, data_dir):
    t = _t(spark, data_dir)
    return A.status_history(t.transfers, t.status_updates)


# Signals and scoring -------------------------------------------------------------

def flag_high_frequency_job(spark, data_dir):
    t = _t(spark, data_dir)
    return S.flag_high_frequency(t.transfers, t.recipients)


def flag_amount_spike_job(spark, data_dir):
    return S.flag_amount_spike(_t(spark, data_dir).transfers)


def flag_new_recipient_burst_job(spark, data_dir):
    t = _t(spark, data_dir)
    return S.flag_new_recipient_burst(t.transfers, t.recipients)


def flag_unusual_hours_job(spark, data_dir):
    return S.flag_unusual_hours(_t(spark, data_dir).transfers)


def flag_multiple_accounts_job(spark, data_dir):
    t = _t(spark, data_dir)
    return S.flag_multiple_accounts(t.transfers, t.recipients)


def detect_takeover_job(spark, data_dir):
    return S.detect_takeover(_t(spark, data_dir).transfers)


def detect_impersonation_job(spark, data_dir):
    t = _t(spark, data_dir)
    return S.detect_impersonation(t.transfers, t.recipients)


def detect_smurfing_job(spark, data_dir):
    t = _t(spark, data_dir)
    return S.detect_smurfing(t.transfers, t.recipients)


def detect_circular_job(spark, data_dir):
    t = _t(spark, data_dir)
    return S.detect_circular(t.transfers, t.recipients, t.users)


def detect_rapid_onboarding_job(spark, data_dir):
    t = _t(spark, data_dir)
    return S.detect_rapid_onboarding(t.transfers, t.users)


def detect_probe_job(spark, data_dir):
    return S.detect_probe(_t(spark, data_dir).transfers)


def detect_time_evasion_job(spark, data_dir):
    return S.detect_time_evasion(_t(spark, data_dir).transfers)


def rule_score_job(spark, data_dir):
    t = _t(spark, data_dir)
    return RU.rule_score(t.transfers, t.recipients, t.users)


def fallback_score_job(spark, data_dir):
    return SC.fallback_score(_t(spark, data_dir).transfers)


def parse_verdicts_job(spark, data_dir):
    return SC.parse_verdicts(_t(spark, data_dir).model_replies)


def _replayed(spark, data_dir):
    t = _t(spark, data_dir)
    return SC.replay_model_verdicts(t.model_replies, t.transfers), t


def replay_model_verdicts_job(spark, data_dir):
    v, _ = _replayed(spark, data_dir)
    return v.select("txn_id", "source", "is_fraud", "fraud_type", "anomaly_score", "velocity_flags", "evidence")


def decide_job(spark, data_dir):
    v, _ = _replayed(spark, data_dir)
    return SC.decide(v)


def risk_tier_job(spark, data_dir):
    v, _ = _replayed(spark, data_dir)
    return SC.risk_tier(v)


def plan_remediation_job(spark, data_dir):
    v, t = _replayed(spark, data_dir)
    return SC.plan_remediation(v, t.transfers)


def _analysis_times(spark, data_dir):
    """Replayed verdicts with their analysis time: the chosen reply's time, or the last reply's."""
    t = _t(spark, data_dir)
    v = SC.replay_model_verdicts(t.model_replies, t.transfers)
    times = t.model_replies.groupBy("txn_id").agg(F.max("replied_at").alias("analyzed_at"))
    return v.join(times, "txn_id", "left"), t


def analysis_log_write_job(spark, data_dir, out_dir: str | None = None):
    v, t = _analysis_times(spark, data_dir)
    path = sinks.out_path(_out(spark, out_dir, "analysis_log_write"), "analysis_log")
    SCR.append_analyses(R.analysis_log_rows(v, t.transfers), path, t.analysis_log)
    return spark.read.parquet(path).select(
        "txn_id", "reference_number", "sender_id", "recipient_id", "source_amount", "is_fraud", "fraud_type",
        "anomaly_score", "velocity_flags", "evidence", "decision", "analyzed_at",
    )


def analysis_archive_write_job(spark, data_dir, out_dir: str | None = None):
    v, t = _analysis_times(spark, data_dir)
    rows = R.archive_rows(v, t.transfers)
    path = sinks.out_path(_out(spark, out_dir, "analysis_archive_write"), "analysis_archive")
    sinks.append_to_log(rows, path, "txn_id")
    return spark.read.parquet(path).select(*rows.columns)


def remediation_apply_job(spark, data_dir, out_dir: str | None = None):
    v, t = _replayed(spark, data_dir)
    plans = SC.plan_remediation(v, t.transfers).join(v.select("txn_id"), "txn_id")
    summary, users_new, refused = R.remediation_apply(plans, t.users)
    out = _out(spark, out_dir, "remediation_apply")
    decided = SC.with_outcome(v)
    sinks.write_snapshot(R.apply_verdicts_to_transfers(t.transfers, decided), sinks.snapshot_path(out, "transfers"))
    sinks.write_snapshot(users_new, sinks.snapshot_path(out, "users"))
    sinks.append_new(refused, sinks.out_path(out, "refused_actions"), ["txn_id", "action"])
    return summary


def remediation_log_job(spark, data_dir, out_dir: str | None = None):
    rows = R.remediation_log(_t(spark, data_dir).analysis_log)
    path = sinks.out_path(_out(spark, out_dir, "remediation_log"), "remediation_log")
    sinks.append_to_log(rows.withColumn("execution_date", F.to_date("executed_at")), path, "analysis_id", ["execution_date"])
    return spark.read.parquet(path).select(*rows.columns)


def freeze_log_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    t = _t(spark, data_dir)
    return R.freeze_log(t.analysis_log, t.account_commands, as_of)


def reverification_queue_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    t = _t(spark, data_dir)
    return R.reverification_queue(t.analysis_log, t.account_commands, as_of)


def result_export_job(spark, data_dir, out_dir: str | None = None):
    rec = R.result_export(_t(spark, data_dir).bulk_uploads)
    path = sinks.snapshot_path(_out(spark, out_dir, "result_export"), "records")
    rec.select("record").write.text(path)
    return rec.select("upload_id", "uploaded_at", "content", "record")


# Investigation -------------------------------------------------------------------

def case_view_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    t = _t(spark, data_dir)
    freezes = R.freeze_log(t.analysis_log, t.account_commands, as_of)
    return Q.case_view(t.transfers, t.users, t.recipients, t.analysis_log, freezes)


def recent_high_scores_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    t = _t(spark, data_dir)
    return Q.recent_high_scores(t.transfers, t.users, as_of)


def frozen_wallets_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    t = _t(spark, data_dir)
    return Q.frozen_wallets(t.users, t.account_commands, R.freeze_log(t.analysis_log, t.account_commands, as_of))


def repeat_offenders_job(spark, data_dir):
    t = _t(spark, data_dir)
    return Q.repeat_offenders(t.analysis_log, t.users)


def reverification_by_priority_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    t = _t(spark, data_dir)
    return Q.reverification_by_priority(R.reverification_queue(t.analysis_log, t.account_commands, as_of), t.users)


def top_scores_this_week_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    t = _t(spark, data_dir)
    return Q.top_scores_this_week(t.transfers, t.users, as_of)


def recent_remediations_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    t = _t(spark, data_dir)
    return Q.recent_remediations(R.remediation_log(t.analysis_log), t.users, as_of)


def recent_analyses_job(spark, data_dir, limit: int = 50):
    return Q.recent_analyses(_t(spark, data_dir).analysis_log, limit)


def high_risk_cases_job(spark, data_dir):
    return Q.high_risk_cases(_t(spark, data_dir).analysis_log)


def investigate_job(spark, data_dir, sql: str = Q.DEFAULT_INVESTIGATION, limit: int = 100, as_of: str = DEFAULT_AS_OF):
    t = _t(spark, data_dir)
    views = {n: getattr(t, n) for n in ("users", "recipients", "transfers", "transfer_queue", "analysis_log", "exchange_rates", "account_commands")}
    views["case_view"] = case_view_job(spark, data_dir, as_of)
    views["remediation_actions"] = R.remediation_log(t.analysis_log)
    views["wallet_freeze_log"] = R.freeze_log(t.analysis_log, t.account_commands, as_of)
    views["kyc_reverification_queue"] = R.reverification_queue(t.analysis_log, t.account_commands, as_of)
    return Q.investigate(spark, views, sql, limit)


# Reports and sketches ----------------------------------------------------------------

def corridor_daily_volume_job(spark, data_dir):
    return RP.corridor_daily_volume(_t(spark, data_dir).transfers)


def decision_daily_summary_job(spark, data_dir):
    return RP.decision_daily_summary(_t(spark, data_dir).analysis_log)


def sender_risk_profile_job(spark, data_dir):
    t = _t(spark, data_dir)
    return RP.sender_risk_profile(t.transfers, RU.rule_score(t.transfers, t.recipients, t.users))


def approx_account_fan_in_job(spark, data_dir):
    t = _t(spark, data_dir)
    return RP.approx_account_fan_in(t.transfers, t.recipients)


def approx_amount_quantiles_job(spark, data_dir):
    return RP.approx_amount_quantiles(_t(spark, data_dir).transfers)


def approx_daily_active_senders_job(spark, data_dir):
    return RP.approx_daily_active_senders(_t(spark, data_dir).transfers)


# Graphs, enrichment, models -----------------------------------------------------------

def fraud_ring_components_job(spark, data_dir):
    t = _t(spark, data_dir)
    return G.fraud_ring_components(t.transfers, t.recipients)


def trace_fraud_money_job(spark, data_dir):
    t = _t(spark, data_dir)
    return G.trace_fraud_money(t.transfers, t.recipients, t.users, t.analysis_log)


def enrich_profiles_job(spark, data_dir):
    t = _t(spark, data_dir)
    return E.enrich_profiles(t.transfers, t.users, t.recipients)


def enrich_transactions_job(spark, data_dir):
    t = _t(spark, data_dir)
    return E.enrich_transactions(t.transfers, t.users, t.recipients)


def render_cases_job(spark, data_dir):
    from transferlens.operators.inference import render_cases, transfer_section

    t = _t(spark, data_dir)
    records = E.enrich_transactions(t.transfers, t.users, t.recipients, extra={"transfer": transfer_section()})
    return render_cases(records, t.transfers)


def model_score_job(spark, data_dir, waits: tuple[float, ...] = (1.0, 2.0)):
    """Score every rendered case with a scorer that answers from the recorded model replies."""
    from transferlens.operators.inference import model_score, recorded_reply_scorer, render_cases, transfer_section

    t = _t(spark, data_dir)
    recorded = t.model_replies.groupBy(F.col("txn_id").alias("id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("attempt", "reply_id", "reply"))), lambda x: x["reply"]).alias("recorded")
    )
    extra = {"transfer": transfer_section(), "recorded": F.col("recorded")}
    records = E.enrich_transactions(t.transfers.join(recorded, "id", "left"), t.users, t.recipients, extra=extra)
    return model_score(records, t.transfers, recorded_reply_scorer, waits=waits, render=lambda r: render_cases(r, t.transfers))


def learned_fraud_classifier_job(spark, data_dir, out_dir: str | None = None):
    from transferlens.operators.classifier import learned_fraud_classifier

    t = _t(spark, data_dir)
    scores, model, auc = learned_fraud_classifier(t.transfers, t.recipients, t.users, t.status_updates)
    out = _out(spark, out_dir, "learned_fraud_classifier")
    model.save(sinks.snapshot_path(out, "model"))
    spark.createDataFrame([(float(auc),)], "evaluation_auc double").write.json(sinks.snapshot_path(out, "evaluation"))
    path = sinks.snapshot_path(out, "scores")
    scores.write.parquet(path)
    return spark.read.parquet(path)


def fraud_screening_batch_job(spark, data_dir, out_dir: str | None = None):
    t = _t(spark, data_dir)
    out = _out(spark, out_dir, "fraud_screening_batch")
    results = SCR.fraud_screening_batch(t.transfer_queue, t.transfers, t.users, t.analysis_log, out, by_rules(t))
    return results.select(*SCR.RESULT_COLUMNS)


def model_first_screening_job(spark, data_dir, out_dir: str | None = None, scorer=by_recorded_replies):
    """Screen the queue by what the model said of each transfer, or by its amount where the model failed."""
    t = _t(spark, data_dir)
    out = _out(spark, out_dir, "model_first_screening")
    results = SCR.fraud_screening_batch(t.transfer_queue, t.transfers, t.users, t.analysis_log, out, scorer(t))
    return results.select("txn_id", "reference_number", "sender_id", "source", *SCR.RESULT_COLUMNS[3:])


# Audits -----------------------------------------------------------------------------

def money_loops_job(spark, data_dir):
    t = _t(spark, data_dir)
    return money_loops(t.transfers, t.recipients, t.users)


def account_name_mismatches_job(spark, data_dir):
    t = _t(spark, data_dir)
    return account_name_mismatches(t.recipients, t.transfers)


def freeze_impact_replay_job(spark, data_dir):
    """What becomes of the logged requests if critical ones freeze their sender at once."""
    t = _t(spark, data_dir)
    return freeze_impact(t.transfer_requests, t.account_commands, t.users, t.recipients, t.exchange_rates)


def payout_exposure_job(spark, data_dir):
    return payout_exposure(_t(spark, data_dir).transfers)


def amount_against_history_job(spark, data_dir):
    return amount_against_history(_t(spark, data_dir).transfers)


def screening_gap_audit_job(spark, data_dir):
    t = _t(spark, data_dir)
    return AU.screening_gaps(t.transfers, t.transfer_queue, t.analysis_log)


def screening_backtest_job(spark, data_dir):
    """The rule scorer, the amount fallback and the logged scores against what reviewers decided."""
    from transferlens.operators.classifier import outcome_labels

    t = _t(spark, data_dir)
    outcomes = staged(outcome_labels(t.status_updates).join(t.transfers.select(F.col("id").alias("txn_id")), "txn_id", "left_semi"), "outcomes")
    latest = t.analysis_log.groupBy("txn_id").agg(F.max_by("anomaly_score", F.struct("analyzed_at", "id")).alias("anomaly_score"))
    # Most transfers have no outcome, so they only serve as history.
    rules = RU.rule_verdicts(t.transfers, t.recipients, t.users, only=outcomes)
    scorers = {"RULE": rules, "AMOUNT": SC.fallback_score(t.transfers), "LOG": latest}
    rows = [df.select(F.lit(name).alias("scorer"), "txn_id", F.col("anomaly_score").cast("double").alias("anomaly_score")) for name, df in scorers.items()]
    return AU.score_thresholds(rows[0].unionByName(rows[1]).unionByName(rows[2]), outcomes, list(scorers))


def frozen_sender_review_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    t = _t(spark, data_dir)
    freezes = staged(R.freeze_log(t.analysis_log, t.account_commands, as_of), "freezes")
    checks = R.reverification_queue(t.analysis_log, t.account_commands, as_of)
    return AU.frozen_senders(freezes, R.remediation_log(t.analysis_log), checks, t.transfers, t.users)


def funding_reconciliation_job(spark, data_dir, funded_dir: str, out_dir: str | None = None):
    """Check the wallets that a funding run left in ``funded_dir``, and write the users whose ledger doesn't close."""
    t, new = _t(spark, data_dir), _t(spark, [data_dir, funded_dir])
    ledgers = staged(AU.wallet_ledgers(t.users, t.transfers, t.account_commands, new.users, new.transfers), "ledgers")
    sinks.write_snapshot(ledgers.filter("NOT closes"), sinks.snapshot_path(_out(spark, out_dir, "funding_reconciliation"), "open_ledgers"))
    return ledgers


def sender_first_seen_cohorts_job(spark, data_dir):
    t = _t(spark, data_dir)
    verdicts = RU.rule_score(t.transfers, t.recipients, t.users)
    return AU.signup_cohorts(t.users, t.transfers, verdicts, S.detect_rapid_onboarding(t.transfers, t.users))


# Streaming --------------------------------------------------------------------------

def fraud_screening_stream_job(spark, data_dir, out_dir: str | None = None):
    """Drain the queue as a stream (available-now trigger) and return the screened transfers."""
    from transferlens.streaming.screening import fraud_screening_stream

    return fraud_screening_stream(spark, data_dir, _out(spark, out_dir, "fraud_screening_stream"))


def stream_dedup_job(spark, data_dir, out_dir: str | None = None):
    """Merge transfers (pushed deliveries) and queue rows (polled deliveries) as streams."""
    from transferlens.streaming.dedup import dedup_results, start_dedup_stream
    from transferlens.streaming.sources import stream_table

    out = _out(spark, out_dir, "stream_dedup")
    q = start_dedup_stream(spark, stream_table(spark, data_dir, "transfers"), stream_table(spark, data_dir, "transfer_queue"), out)
    q.awaitTermination()
    return dedup_results(spark, out)


def stream_velocity_job(spark, data_dir, out_dir: str | None = None):
    """Velocity flags from a transfer stream that keeps each sender's history as its state."""
    from transferlens.streaming.sources import stream_table
    from transferlens.streaming.velocity import start_velocity_stream, velocity_results

    out = _out(spark, out_dir, "stream_velocity")
    q = start_velocity_stream(spark, stream_table(spark, data_dir, "transfers"), _t(spark, data_dir).recipients, out)
    q.awaitTermination()
    return velocity_results(spark, out)


# Reports of our own ----------------------------------------------------------------

def corridor_pricing_drift_job(spark, data_dir):
    """Daily count of transfers whose stored fee or target amount differs from today's pricing."""
    t = _t(spark, data_dir)
    return RP.corridor_pricing_drift(P.price_transfers(t.transfers, t.users, t.recipients, t.exchange_rates), t.transfers)


def weekly_signal_counts_job(spark, data_dir):
    """Per sender and week, how often each fraud signal fired."""
    t = _t(spark, data_dir)
    return RP.weekly_signal_counts(S.all_signals(t.transfers, t.recipients, t.users))
