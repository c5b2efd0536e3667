"""Velocity flags and fraud detectors over the transfers table.

Every signal looks back from a transfer at its own time and never past it.
The shared parts are computed once per frame:

* the sender's 24-hour frame (counts, distinct accounts, new payees,
  sub-limit amounts) - one bucketed range window;
* the sender's previous 19 transfers (amount spike, takeover, spacing) -
  one bucketed row window;
* the (sender, payee) 24-hour frame for probes and the account's 7-day
  frame for impersonation;
* owner-resolved hops for money loops, joined on user pairs and time
  buckets.

Money is compared in whole cents so results do not depend on float noise or
on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transferlens.config import DEFAULTS, Thresholds
from transferlens.functions.money import cents
from transferlens.functions.text import account_number_key, norm_name
from transferlens.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, micros
from transferlens.operators.windows import BUCKET, busy_keys, day_and_rows_lookback, distinct_in_range, range_lookback, range_sums, rows_lookback
from transferlens.session import staged

DAY = MICROS_PER_DAY
#: What signals read of a transfer.
BASE_COLUMNS = ("id", "sender_id", "recipient_id", "created_at", "source_amount")


def transfer_base(transfers: DataFrame) -> DataFrame:
    """The columns every signal reads, with cents and a micros time axis."""
    return transfers.select(
        F.col("id").alias("txn_id"), "sender_id", "recipient_id", "created_at", "source_amount",
        cents(F.col("source_amount")).alias("cents"), micros(F.col("created_at")).alias("ts"),
    )


def recipient_accounts(recipients: DataFrame) -> DataFrame:
    """Recipient id with its account key (bank, account number without white space)."""
    return recipients.select(
        F.col("id").alias("recipient_id"),
        F.struct(F.col("bank_name").alias("bank"), account_number_key(F.col("account_number")).alias("acct")).alias("account"),
        F.col("created_at").alias("recipient_created_at"),
        F.col("name").alias("recipient_name"),
    )


def payees(recipients: DataFrame) -> DataFrame:
    """Each recipient's save time, bank account, and when each name of that account was first saved.

    The account is named by the smallest recipient id that has it: a number is cheaper to move about than two texts.
    """
    r = recipient_accounts(recipients)
    names = r.groupBy("account", norm_name(F.col("recipient_name")).alias("nname")).agg(
        F.min("recipient_id").alias("_id"), F.min("recipient_created_at").alias("_saved")
    )
    accounts = names.groupBy("account").agg(F.min("_id").alias("_number"), F.collect_list("_saved").alias("_name_times"))
    return r.join(accounts, "account").select("recipient_id", "recipient_created_at", F.col("_number").alias("account"), "_name_times")


def with_recipient(base: DataFrame, recipients: DataFrame) -> DataFrame:
    """Attach the recipient's account number, its save time and names_by_t, the account's distinct names saved by then.

    Unknown recipients give nulls and no names. Recipient ids are unique, so the join never multiplies transfers.
    """
    saved = F.filter("_name_times", lambda x: x <= F.col("created_at"))
    names = F.when(F.col("_name_times").isNull(), 0).otherwise(F.size(saved)).cast("long")
    return base.join(payees(recipients), "recipient_id", "left").withColumn("names_by_t", names).drop("_name_times")


def with_first_time(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """first_time: the sender's first transfer to this recipient id in (created_at, id) order.

    The first transfer per pair is a grouped ``min`` (combined map-side), so
    a busy pair is never one task's whole group. ``source`` has the same transfers as ``df``, more cheaply.
    """
    firsts = (df if source is None else source).groupBy("sender_id", "recipient_id").agg(F.min(F.struct("ts", "txn_id")).alias("_first"))
    out = df.join(firsts, ["sender_id", "recipient_id"], "left")
    return out.withColumn("first_time", F.col("_first.txn_id") == F.col("txn_id")).drop("_first")


def day_values(th: Thresholds) -> dict[str, Column]:
    """What each transfer adds to its sender's 24-hour measures."""
    limit_c = int(round(th.smurf_limit * 100))
    near_c = int(round(th.smurf_limit * 0.9 * 100))
    under = F.coalesce(F.col("cents") < limit_c, F.lit(False))
    return {
        "count_24h": F.lit(1), "new_in_24h": F.col("first_time"), "under_count": under,
        "under_cents": F.when(under, F.col("cents")).otherwise(0), "near_limit_count": under & (F.col("cents") >= near_c),
    }


def sender_day_features(df: DataFrame, th: Thresholds = DEFAULTS, only: tuple[str, ...] | None = None) -> DataFrame:
    """Sender 24-hour frame: count_24h, accounts_24h, new_in_24h and the sub-limit sums.

    ``only`` limits the measures (and the columns context copies carry) to
    those a caller needs.
    """
    values = day_values(th)
    reads = {"count_24h": [], "new_in_24h": ["first_time"],
             "under_count": ["cents"], "under_cents": ["cents"], "near_limit_count": ["cents"]}
    want_accounts = only is None or "accounts_24h" in only
    if only is not None:
        values = {k: v for k, v in values.items() if k in only}
    if want_accounts:
        df = accounts_24h(df)
    if not values:
        return df
    ctx = sorted({c for k in values for c in reads[k]})
    return range_lookback(df, ["sender_id"], "ts", DAY, values, context_cols=ctx)


def accounts_table(base: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """(txn_id, accounts_24h): distinct accounts the sender paid in [t - 24 h, t], by enter/leave prefix sums."""
    return distinct_in_range(base, "sender_id", "account", "ts", "txn_id", DAY, "accounts_24h", busy)


def with_counts(df: DataFrame, counts: DataFrame, *names: str) -> DataFrame:
    """Join per-transfer counts back; a transfer without a count has 0."""
    out = df.join(counts, "txn_id", "left")
    for n in names:
        out = out.withColumn(n, F.coalesce(F.col(n), F.lit(0).cast("long")))
    return out


def accounts_24h(df: DataFrame) -> DataFrame:
    """Add accounts_24h to transfers that carry their account."""
    return with_counts(df, accounts_table(df), "accounts_24h")


def _prior_aggs(th: Thresholds) -> dict:
    n = th.prior_rows
    return {
        "prior_count": lambda w: F.count(F.lit(1)).over(w.rowsBetween(-n, -1)),
        "prior_cents": lambda w: F.sum("cents").over(w.rowsBetween(-n, -1)),
        "_t1": lambda w: F.lag("ts", 1).over(w),
        "_t2": lambda w: F.lag("ts", 2).over(w),
        "_t3": lambda w: F.lag("ts", 3).over(w),
    }


def _spacing(out: DataFrame, th: Thresholds) -> DataFrame:
    g1 = (F.col("ts") - F.col("_t1")).cast("double")
    g2 = (F.col("_t1") - F.col("_t2")).cast("double")
    g3 = (F.col("_t2") - F.col("_t3")).cast("double")
    mean = (g1 + g2 + g3) / 3.0
    spread = F.greatest(g1, g2, g3) - F.least(g1, g2, g3)
    even = F.coalesce((mean > 0) & (spread <= F.lit(th.evasion_tolerance) * mean), F.lit(False))
    return out.withColumn("even_spacing", even).drop("_t1", "_t2", "_t3")


def sender_frames(df: DataFrame, th: Thresholds = DEFAULTS, source: DataFrame | None = None) -> DataFrame:
    """The sender's 24-hour measures, previous-19-rows measures and probes in one shuffle.

    ``source`` has the same transfers as ``df``, more cheaply.
    """
    probe_width = th.probe_window_hours * MICROS_PER_HOUR
    probes = range_sums(_probe_values(th), ["sender_id", BUCKET, "recipient_id"], "ts", probe_width, -1)
    out = day_and_rows_lookback(
        df, "sender_id", "ts", "txn_id", DAY, th.prior_rows, day_values(th), _prior_aggs(th),
        context_cols=["first_time", "cents", "recipient_id"], others=probes, size=max(DAY, probe_width),
        busy=busy_keys(df if source is None else source, ["sender_id"]), source=source,
    )
    return _spacing(out, th)


def prior_features(df: DataFrame, th: Thresholds = DEFAULTS, source: DataFrame | None = None) -> DataFrame:
    """Previous 19 transfers of the sender: prior_count, prior_cents, and the last three gaps."""
    busy = busy_keys(df if source is None else source, ["sender_id"])
    out = rows_lookback(
        df, "sender_id", "ts", "txn_id", th.prior_rows, _prior_aggs(th), bucket=DAY, context_cols=["cents"], busy=busy, source=source,
    )
    return _spacing(out, th)


def _probe_values(th: Thresholds) -> dict[str, Column]:
    return {"probe_count": F.col("cents").between(int(round(th.probe_low * 100)), int(round(th.probe_high * 100)))}


def probe_features(df: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """probe_count: the sender's tiny payments to the same recipient in [t - window, t)."""
    return range_lookback(
        df, ["sender_id", "recipient_id"], "ts", th.probe_window_hours * MICROS_PER_HOUR, _probe_values(th),
        include_current_time=False, context_cols=["cents"],
    )


def impersonation_table(df: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """(txn_id, senders_7d) for transfers with a known account.

    senders_7d counts distinct senders paying the account in the 7 days up to
    the transfer, by prefix sums of enter/leave events (see
    ``distinct_in_range``), so a popular account costs the same per transfer
    as any other.
    """
    known = df.filter(F.col("account").isNotNull())
    return distinct_in_range(known, "account", "sender_id", "ts", "txn_id", th.impersonation_days * DAY, "senders_7d")


def impersonation_features(df: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """Add senders_7d; transfers to unknown recipients get a zero count."""
    return with_counts(df, impersonation_table(df, th), "senders_7d")


def recipient_owners(recipients: DataFrame, users: DataFrame) -> DataFrame:
    """Recipient id to the one user whose normalised full name equals the payee name."""
    unique_users = (
        users.select(norm_name(F.col("full_name")).alias("nname"), F.col("id").alias("owner_id"))
        .groupBy("nname")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("owner_id").alias("owner_id"))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )
    return recipients.select(F.col("id").alias("recipient_id"), norm_name(F.col("name")).alias("nname")).join(
        unique_users, "nname", "inner"
    ).select("recipient_id", "owner_id")


def hops(transfers: DataFrame, recipients: DataFrame, users: DataFrame) -> DataFrame:
    """Money hops between users: (txn_id, src, dst, ts, cents); self-payments dropped."""
    base = transfer_base(transfers)
    return (
        base.join(recipient_owners(recipients, users), "recipient_id", "inner")
        .select("txn_id", F.col("sender_id").alias("src"), F.col("owner_id").alias("dst"), "ts", "cents")
        .filter((F.col("src") != F.col("dst")) & F.col("cents").isNotNull())
    )


def _bucketed(df: DataFrame, ts: str, size: int, copies: int, name: str = "_b") -> DataFrame:
    """Rows tagged with their time bucket and the next ``copies`` buckets (range-join helper)."""
    b = F.floor(F.col(ts) / F.lit(size)).cast("long")
    return df.withColumn(name, F.explode(F.sequence(b, b + F.lit(copies))))


def _amount_band(amount: str) -> Column:
    """Binary digits of an amount. The next hop carries half of it or more, so has as many digits or one less."""
    return F.length(F.bin(amount))


def _next_bands(df: DataFrame, amount: str) -> DataFrame:
    """Rows tagged with each band (``_m``) that the next hop's amount may lie in."""
    return df.withColumn("_m", F.explode(F.array(_amount_band(amount) - 1, _amount_band(amount))))


def circular_closers(transfers: DataFrame, recipients: DataFrame, users: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """Transfers that close a 2- or 3-user loop: (txn_id, loop_users), smallest size per transfer.

    Hops are range-joined on user pairs plus a time bucket as wide as the
    window, so a busy user is only paired with hops of the same few days,
    never with all of their history, and only with those of a fitting order of size. Hops that cannot start or continue a
    loop (no way back) are semi-joined away first.
    """
    width = th.circular_window_hours * MICROS_PER_HOUR
    h = hops(transfers, recipients, users)
    in_amount = lambda prev, nxt: (F.col(nxt) <= F.col(prev)) & (F.col(nxt) * 2 >= F.col(prev))

    # Two users: h1 u1->u2 then h2 u2->u1.
    h1 = _bucketed(h.select(F.col("src").alias("u1"), F.col("dst").alias("u2"), F.col("ts").alias("t1"), F.col("cents").alias("c1")), "t1", width, 1)
    h2 = h.select(F.col("txn_id"), F.col("src").alias("u2"), F.col("dst").alias("u1"), F.col("ts").alias("t2"), F.col("cents").alias("c2"))
    h2 = h2.withColumn("_b", F.floor(F.col("t2") / F.lit(width)).cast("long")).withColumn("_m", _amount_band("c2"))
    two = (
        h2.join(_next_bands(h1, "c1"), ["u1", "u2", "_b", "_m"], "inner")
        .filter((F.col("t1") < F.col("t2")) & (F.col("t2") - F.col("t1") <= width) & in_amount("c1", "c2"))
        .select("txn_id", F.lit(2).alias("loop_users"))
    )

    # Three users: h1 u1->u2, h2 u2->u3, h3 u3->u1.
    sources = h.select(F.col("src").alias("u")).distinct()
    targets = h.select(F.col("dst").alias("u")).distinct()
    a = h.join(targets, h.src == targets.u, "left_semi")  # someone pays u1 back
    a = a.select(F.col("src").alias("u1"), F.col("dst").alias("u2"), F.col("ts").alias("t1"), F.col("cents").alias("c1"))
    bb = h.join(sources, h.dst == sources.u, "left_semi")  # u3 pays onward
    bb = bb.select(F.col("src").alias("u2"), F.col("dst").alias("u3"), F.col("ts").alias("t2"), F.col("cents").alias("c2"))
    a = _next_bands(_bucketed(a, "t1", width, 1), "c1")
    bb = bb.withColumn("_b", F.floor(F.col("t2") / F.lit(width)).cast("long")).withColumn("_m", _amount_band("c2"))
    paths = (
        bb.join(a, ["u2", "_b", "_m"], "inner")
        .filter(
            (F.col("u1") != F.col("u3")) & (F.col("t1") < F.col("t2"))
            & (F.col("t2") - F.col("t1") <= width) & in_amount("c1", "c2")
        )
        .select("u1", "u2", "u3", "t1", "t2", "c2", F.floor(F.col("t1") / F.lit(width)).cast("long").alias("_b"))
    )
    h3 = h.select("txn_id", F.col("src").alias("u3"), F.col("dst").alias("u1"), F.col("ts").alias("t3"), F.col("cents").alias("c3"))
    h3 = h3.withColumn("_b", F.explode(F.sequence(F.floor(F.col("t3") / F.lit(width)).cast("long") - 1, F.floor(F.col("t3") / F.lit(width)).cast("long"))))
    three = (
        h3.withColumn("_m", _amount_band("c3")).join(_next_bands(paths, "c2"), ["u1", "u3", "_b", "_m"], "inner")
        .filter((F.col("t2") < F.col("t3")) & (F.col("t3") - F.col("t1") <= width) & in_amount("c2", "c3"))
        .select("txn_id", F.lit(3).alias("loop_users"))
    )
    return two.unionByName(three).groupBy("txn_id").agg(F.min("loop_users").cast("int").alias("loop_users"))


def with_signup(df: DataFrame, users: DataFrame) -> DataFrame:
    """minutes_since_signup, fractional; null for an unknown sender."""
    u = users.select(F.col("id").alias("sender_id"), F.col("created_at").alias("_signup"))
    return df.join(u, "sender_id", "left").withColumn(
        "minutes_since_signup",
        (F.col("ts") - micros(F.col("_signup"))).cast("double") / F.lit(float(MICROS_PER_MINUTE)),
    ).drop("_signup")


# Hit expressions, one per signal, over the feature columns above.

def hit_high_frequency(th: Thresholds = DEFAULTS) -> Column:
    return F.col("count_24h") >= th.high_frequency_min_count


def spike_test(th: Thresholds = DEFAULTS) -> Column:
    return F.coalesce(
        (F.col("prior_count") >= th.spike_min_prior)
        & (F.col("cents") * F.col("prior_count") >= F.lit(th.spike_ratio) * F.col("prior_cents")),
        F.lit(False),
    )


def fresh_payee(th: Thresholds = DEFAULTS) -> Column:
    rc = micros(F.col("recipient_created_at"))
    return F.coalesce(
        (rc >= F.col("ts") - F.lit(th.fresh_payee_minutes * MICROS_PER_MINUTE)) & (rc <= F.col("ts")),
        F.lit(False),
    )


def hit_new_recipient_burst(th: Thresholds = DEFAULTS) -> Column:
    return fresh_payee(th) | (F.col("first_time") & (F.col("new_in_24h") >= th.new_recipient_min))


def hit_unusual_hours(th: Thresholds = DEFAULTS) -> Column:
    sod = F.hour("created_at") * 3600 + F.minute("created_at") * 60 + F.second("created_at")
    return (sod >= th.unusual_start_hour * 3600) & (sod < th.unusual_end_hour * 3600)


def hit_multiple_accounts(th: Thresholds = DEFAULTS) -> Column:
    return F.col("accounts_24h") >= th.multiple_accounts_min


def hit_takeover(th: Thresholds = DEFAULTS) -> Column:
    big = F.col("cents") * F.col("prior_count") > F.lit(th.takeover_ratio) * F.col("prior_cents")
    return F.coalesce(
        (F.col("prior_count") >= th.spike_min_prior) & ((F.col("first_time") & spike_test(th)) | big),
        F.lit(False),
    )


def hit_impersonation(th: Thresholds = DEFAULTS) -> Column:
    return (F.col("senders_7d") >= th.impersonation_min_senders) | (F.col("names_by_t") >= 2)


def hit_smurfing(th: Thresholds = DEFAULTS) -> Column:
    limit_c = int(round(th.smurf_limit * 100))
    total_c = int(round(th.smurf_total * 100))
    return F.coalesce(
        (F.col("cents") < limit_c) & (F.col("under_count") >= th.smurf_min_count) & (F.col("under_cents") >= total_c),
        F.lit(False),
    )


def hit_rapid_onboarding(th: Thresholds = DEFAULTS) -> Column:
    return F.coalesce(
        (F.col("cents") >= int(round(th.rapid_onboarding_min_amount * 100)))
        & F.col("minutes_since_signup").between(0, th.rapid_onboarding_minutes),
        F.lit(False),
    )


def hit_probe(th: Thresholds = DEFAULTS) -> Column:
    return F.coalesce((F.col("cents") >= int(round(th.probe_min_amount * 100))) & (F.col("probe_count") >= 1), F.lit(False))


def hit_time_evasion(th: Thresholds = DEFAULTS) -> Column:
    return hit_unusual_hours(th) | F.col("even_spacing")


# Per-signal operators: one row per transfer with the measured values.

def flag_high_frequency(transfers: DataFrame, recipients: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    df = sender_day_features(transfer_base(transfers), th, only=("count_24h",))
    return df.select("txn_id", "count_24h", hit_high_frequency(th).alias("hit"))


def flag_amount_spike(transfers: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    df = prior_features(transfer_base(transfers), th)
    mean = F.when(F.col("prior_count") > 0, F.col("prior_cents") / F.col("prior_count") / 100.0)
    return df.select("txn_id", "prior_count", mean.alias("prior_mean"), spike_test(th).alias("hit"))


def flag_new_recipient_burst(transfers: DataFrame, recipients: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    base = transfer_base(transfers)
    saved = recipient_accounts(recipients).select("recipient_id", "recipient_created_at")
    df = sender_day_features(with_first_time(base.join(saved, "recipient_id", "left"), base), th, only=("new_in_24h",))
    return df.select(
        "txn_id", "first_time", "new_in_24h", fresh_payee(th).alias("fresh_payee"),
        hit_new_recipient_burst(th).alias("hit"),
    )


def flag_unusual_hours(transfers: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    return transfers.select(
        F.col("id").alias("txn_id"), F.hour("created_at").alias("hour"), hit_unusual_hours(th).alias("hit")
    )


def flag_multiple_accounts(transfers: DataFrame, recipients: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    df = sender_day_features(with_recipient(transfer_base(transfers), recipients), th, only=("accounts_24h",))
    return df.select("txn_id", "accounts_24h", hit_multiple_accounts(th).alias("hit"))


def detect_takeover(transfers: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    base = transfer_base(transfers)
    df = prior_features(with_first_time(base), th, base)
    return df.select("txn_id", "prior_count", "first_time", hit_takeover(th).alias("hit"))


def detect_impersonation(transfers: DataFrame, recipients: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    df = impersonation_features(with_recipient(transfer_base(transfers), recipients), th)
    return df.select("txn_id", "senders_7d", "names_by_t", hit_impersonation(th).alias("hit"))


def detect_smurfing(transfers: DataFrame, recipients: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    df = sender_day_features(transfer_base(transfers), th, only=("under_count", "under_cents", "near_limit_count"))
    return df.select(
        "txn_id", "under_count", (F.col("under_cents") / 100.0).alias("under_sum"), "near_limit_count",
        hit_smurfing(th).alias("hit"),
    )


def detect_circular(transfers: DataFrame, recipients: DataFrame, users: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    closers = circular_closers(transfers, recipients, users, th)
    return (
        transfers.select(F.col("id").alias("txn_id"))
        .join(closers, "txn_id", "left")
        .select("txn_id", "loop_users", F.col("loop_users").isNotNull().alias("hit"))
    )


def detect_rapid_onboarding(transfers: DataFrame, users: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    df = with_signup(transfer_base(transfers), users)
    return df.select("txn_id", "minutes_since_signup", hit_rapid_onboarding(th).alias("hit"))


def detect_probe(transfers: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    df = probe_features(transfer_base(transfers), th)
    return df.select("txn_id", "probe_count", hit_probe(th).alias("hit"))


def detect_time_evasion(transfers: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    df = prior_features(transfer_base(transfers), th)
    return df.select(
        "txn_id", hit_unusual_hours(th).alias("unusual_hours"), "even_spacing", hit_time_evasion(th).alias("hit")
    )


def all_signals(
    transfers: DataFrame, recipients: DataFrame, users: DataFrame, th: Thresholds = DEFAULTS,
    focus: DataFrame | None = None, loops: bool = True, only: DataFrame | None = None,
) -> DataFrame:
    """Every feature and hit of the twelve signals, one row per transfer.

    With ``focus`` (a DataFrame of txn_id), only those transfers are scored
    and each signal reads only the history it can need: the focus senders'
    own transfers up to the latest focus time (sender frames, previous rows,
    first payments, probes), transfers to the focus accounts in the 7 days
    before (impersonation), and hops in the 72 hours before (money loops).
    The result for a focus transfer equals its row of the whole-table run.
    ``loops=False`` skips money-loop detection (loop_users stays null).
    With ``only`` (a DataFrame of txn_id), the whole history is read, but no other transfers are returned.
    """
    if focus is None:
        base = transfer_base(transfers)
        closers = circular_closers(transfers, recipients, users, th)
        imp_src = with_recipient(base, recipients)
    else:
        # Each part of the history is read by several signals, so it is picked out once.
        target = staged(transfers.join(focus.select(F.col("txn_id").alias("id")), "id", "left_semi").select(*BASE_COLUMNS), "focus-transfers")
        span = target.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi")).first()
        if span["lo"] is None:
            return all_signals(transfers.limit(0), recipients, users, th)
        lo, hi = F.lit(span["lo"]).cast("timestamp_ntz"), F.lit(span["hi"]).cast("timestamp_ntz")
        own = transfers.join(target.select("sender_id").distinct(), "sender_id", "left_semi").filter(F.col("created_at") <= hi)
        base = transfer_base(staged(own.select(*BASE_COLUMNS), "focus-history"))
        recent = transfers.filter(
            (F.col("created_at") >= lo - F.expr(f"INTERVAL {th.impersonation_days} DAYS")) & (F.col("created_at") <= hi)
        )
        accounts = with_recipient(transfer_base(target), recipients).select("account").distinct()
        imp_src = with_recipient(transfer_base(recent), recipients).join(accounts, "account", "left_semi")
        loop_span = transfers.filter(
            (F.col("created_at") >= lo - F.expr(f"INTERVAL {th.circular_window_hours} HOURS")) & (F.col("created_at") <= hi)
        )
        closers = circular_closers(loop_span, recipients, users, th)
    accounts = accounts_table(with_recipient(base, recipients), busy_keys(base, ["sender_id"]))
    imp = impersonation_table(imp_src, th)
    # Joined on the sender while the rows are still narrow.
    df = with_first_time(with_recipient(with_signup(base, users), recipients), base)
    df = sender_frames(df, th, base)
    returned = only if focus is None else focus
    if returned is not None:
        df = df.join(returned.select("txn_id"), "txn_id", "left_semi")
    df = with_counts(df, accounts, "accounts_24h")
    df = with_counts(df, imp, "senders_7d")
    if loops:
        df = df.join(closers, "txn_id", "left")
    else:
        df = df.withColumn("loop_users", F.lit(None).cast("int"))
    return df.select(
        "*",
        hit_high_frequency(th).alias("hit_high_frequency"),
        spike_test(th).alias("hit_amount_spike"),
        hit_new_recipient_burst(th).alias("hit_new_recipient_burst"),
        hit_unusual_hours(th).alias("hit_unusual_hours"),
        hit_multiple_accounts(th).alias("hit_multiple_accounts"),
        hit_takeover(th).alias("hit_takeover"),
        hit_rapid_onboarding(th).alias("hit_rapid_onboarding"),
        F.col("loop_users").isNotNull().alias("hit_circular"),
        hit_probe(th).alias("hit_probe"),
        hit_smurfing(th).alias("hit_smurfing"),
        hit_impersonation(th).alias("hit_impersonation"),
        hit_time_evasion(th).alias("hit_time_evasion"),
    )
