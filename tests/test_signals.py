import pytest

from transferlens.operators import signals as S
from transferlens.sources.tables import Tables

CASES = {
    "flag_high_frequency": lambda t: S.flag_high_frequency(t.transfers, t.recipients),
    "flag_amount_spike": lambda t: S.flag_amount_spike(t.transfers),
    "flag_new_recipient_burst": lambda t: S.flag_new_recipient_burst(t.transfers, t.recipients),
    "flag_unusual_hours": lambda t: S.flag_unusual_hours(t.transfers),
    "flag_multiple_accounts": lambda t: S.flag_multiple_accounts(t.transfers, t.recipients),
    "detect_takeover": lambda t: S.detect_takeover(t.transfers),
    "detect_impersonation": lambda t: S.detect_impersonation(t.transfers, t.recipients),
    "detect_smurfing": lambda t: S.detect_smurfing(t.transfers, t.recipients),
    "detect_circular": lambda t: S.detect_circular(t.transfers, t.recipients, t.users),
    "detect_rapid_onboarding": lambda t: S.detect_rapid_onboarding(t.transfers, t.users),
    "detect_probe": lambda t: S.detect_probe(t.transfers),
    "detect_time_evasion": lambda t: S.detect_time_evasion(t.transfers),
}


def test_combined_signals_equal_single_signal_queries(spark, sf001):
    from pyspark.sql import functions as F

    t = Tables(spark, sf001)
    combined = {r.txn_id: r for r in S.all_signals(t.transfers, t.recipients, t.users).collect()}
    pairs = {
        "hit_high_frequency": CASES["flag_high_frequency"], "hit_amount_spike": CASES["flag_amount_spike"],
        "hit_new_recipient_burst": CASES["flag_new_recipient_burst"], "hit_unusual_hours": CASES["flag_unusual_hours"],
        "hit_multiple_accounts": CASES["flag_multiple_accounts"], "hit_takeover": CASES["detect_takeover"],
        "hit_impersonation": CASES["detect_impersonation"], "hit_smurfing": CASES["detect_smurfing"],
        "hit_circular": CASES["detect_circular"], "hit_rapid_onboarding": CASES["detect_rapid_onboarding"],
        "hit_probe": CASES["detect_probe"], "hit_time_evasion": CASES["detect_time_evasion"],
    }
    for col, make in pairs.items():
        single = {r.txn_id: r.hit for r in make(t).select("txn_id", "hit").collect()}
        assert single == {k: r[col] for k, r in combined.items()}, col
    spikes = {r.txn_id: (r.prior_count, r.count_24h, r.under_count) for r in combined.values()}
    hf = {r.txn_id: r.count_24h for r in S.flag_high_frequency(t.transfers, t.recipients).collect()}
    assert all(spikes[k][1] == v for k, v in hf.items())


def test_weekly_signal_counts_add_up(spark, sf001):
    from pyspark.sql import functions as F

    from transferlens.plans import jobs as J

    w = J.weekly_signal_counts_job(spark, sf001)
    t = Tables(spark, sf001)
    assert w.agg(F.sum("n_transfers")).first()[0] == t.transfers.count()
    smurf = S.detect_smurfing(t.transfers, t.recipients).filter("hit").count()
    assert w.agg(F.sum("smurfing_hits")).first()[0] == smurf
