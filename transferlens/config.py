"""Enumerations, fixed business values and detector thresholds."""

from __future__ import annotations

from dataclasses import dataclass

# Transfer statuses accepted by a status update.
TRANSFER_STATUSES = (
    "PENDING", "FUNDED", "PROCESSING", "COMPLETED", "CANCELLED", "FAILED", "SUSPICIOUS",
)

# Identity-check (KYC) statuses.
KYC_STATUSES = ("APPROVED", "PENDING_SUBMISSION", "PENDING_APPROVAL", "REJECTED", "FROZEN")

# Identity documents accepted on submission (compared lower-cased).
KYC_DOCUMENT_TYPES = ("passport", "national_id", "drivers_license")

# Base currencies a user may choose.
SUPPORTED_CURRENCIES = ("USD", "EUR", "GBP", "KES", "INR", "PHP", "MXN")

# Same-currency transfers: fixed rate and fee fraction.
SAME_CURRENCY_RATE = 1.0
SAME_CURRENCY_FEE = 0.005

# Default rate rows seeded into an empty table:
# (source, target, rate, fee fraction).
DEFAULT_RATES = (
    ("USD", "EUR", 0.92, 0.01),
    ("USD", "KES", 131.50, 0.015),
    ("USD", "INR", 83.40, 0.012),
    ("USD", "PHP", 56.80, 0.013),
    ("USD", "GBP", 0.79, 0.009),
    ("USD", "MXN", 18.25, 0.014),
)

NO_FRAUD_TYPE = "None"

NO_FLAG = "NONE"


@dataclass(frozen=True)
class Thresholds:
    """Detector parameters. Defaults are the documented rule values."""

    high_frequency_min_count: int = 6
    spike_ratio: float = 3.0
    prior_rows: int = 19
    spike_min_prior: int = 3
    fresh_payee_minutes: int = 10
    new_recipient_min: int = 2
    unusual_start_hour: int = 1
    unusual_end_hour: int = 5
    multiple_accounts_min: int = 4
    takeover_ratio: float = 10.0
    impersonation_min_senders: int = 3
    impersonation_days: int = 7
    smurf_limit: float = 500.0
    smurf_min_count: int = 3
    smurf_total: float = 1000.0
    circular_window_hours: int = 72
    rapid_onboarding_minutes: int = 30
    rapid_onboarding_min_amount: float = 500.0
    probe_window_hours: int = 24
    probe_min_amount: float = 100.0
    probe_low: float = 1.0
    probe_high: float = 5.0
    evasion_tolerance: float = 0.10


DEFAULTS = Thresholds()

# Rule-score weights per signal and the fraud cut-off.
RULE_WEIGHTS = {
    "takeover": 60,
    "rapid_onboarding": 60,
    "circular": 50,
    "probe": 50,
    "smurfing": 45,
    "impersonation": 45,
    "time_evasion": 20,
}
FLAG_WEIGHT = 10
FRAUD_SCORE_CUTOFF = 75.0
