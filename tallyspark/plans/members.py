"""Member reports: sign-ups, cohorts, repeat and returning payers, referrals,
levels over time, and the member snapshot merged with its change feed.

Per-member windows only run after payments are reduced to one row per
(member, week) or (member, month), so even the corporate member that pays a
large share of all payments contributes at most one row per period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import month_start, parse_day, ts_literal, wall_micros, week_start
from tallyspark.functions.text import lower_trim, lower_trim_nullif_empty
from tallyspark.operators.joins import join_on_keys
from tallyspark.operators.ranks import rank_positions
from tallyspark.operators.trees import below
from tallyspark.plans.common import LATEST_CTE, PAID_CTE, money_sum, paid_payments, tables
from tallyspark.session import new_work_dir
from tallyspark.sinks.versions import write_version

SNAPSHOT_COLUMNS = ["member_id", "member_no", "nickname", "gender", "city", "level",
                    "signup_at", "birth_date", "referrer_id"]

#: Member levels from lowest to highest, with their rank.
LEVEL_RANKS = {"bronze": 1, "silver": 2, "gold": 3, "platinum": 4}


def _paid_by_member(payments: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = ["payment_id", "member_id", "created_at", *(extra or [])]
    return paid_payments(payments, cols).where(F.col("member_id").isNotNull())


# --------------------------------------------------------------------------
# new_members_weekly
# --------------------------------------------------------------------------

def new_members_weekly(spark: SparkSession, root: str) -> DataFrame:
    """New members per signup week, normalised city and level."""
    (members,) = tables(spark, root, "members")
    return members.groupBy(week_start("signup_at").alias("week_start"),
                           lower_trim_nullif_empty("city").alias("city"),
                           lower_trim_nullif_empty("level").alias("level")).agg(
        F.count(F.lit(1)).alias("new_members"))


NEW_MEMBERS_WEEKLY_SQL = """
SELECT date_trunc('week', signup_at)::DATE AS week_start, nullif(lower(trim(city)), '') AS city,
       nullif(lower(trim(level)), '') AS level, count(*) AS new_members
FROM members GROUP BY ALL
"""


# --------------------------------------------------------------------------
# member_cohort_retention
# --------------------------------------------------------------------------

def member_cohort_retention(spark: SparkSession, root: str, first_cohort: str = "2025-01-06",
                            as_of: str = "2026-03-23") -> DataFrame:
    """Share of each signup week's members who pay in each later week."""
    members, payments = tables(spark, root, "members", "payments")
    end = dt.date.fromisoformat(as_of)
    cohort_members = (members.where(F.col("signup_at") >= ts_literal(first_cohort))
                             .select("member_id", week_start("signup_at").alias("cohort_week")))
    sizes = cohort_members.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_offset = F.floor(F.datediff(F.lit(end), F.col("cohort_week")) / 7).cast("int")
    grid = sizes.where(F.col("cohort_week") <= F.lit(end)).select("cohort_week", "cohort_size",
                        F.explode(F.sequence(F.lit(0), last_offset)).alias("week_offset"))
    active_weeks = (_paid_by_member(payments)
                    .select("member_id", week_start("created_at").alias("pay_week")).distinct())
    active = (active_weeks.join(cohort_members, "member_id")
                          .select("cohort_week", (F.datediff("pay_week", "cohort_week") / 7).cast("int")
                                  .alias("week_offset"))
                          .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active")))
    out = grid.join(active, ["cohort_week", "week_offset"], "left")
    act = F.coalesce("active", F.lit(0))
    return out.select("cohort_week", "week_offset", "cohort_size", act.alias("active"),
                      (act / F.col("cohort_size")).alias("rate"))


MEMBER_COHORT_RETENTION_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
c AS (SELECT member_id, date_trunc('week', signup_at)::DATE AS cohort_week FROM members
      WHERE signup_at >= TIMESTAMP '2025-01-06'),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_week, cohort_size, unnest(range(0, (DATE '2026-03-23' - cohort_week) // 7 + 1))::INT AS week_offset FROM s),
a AS (SELECT DISTINCT member_id, date_trunc('week', created_at)::DATE AS w FROM paid WHERE member_id IS NOT NULL),
x AS (SELECT c.cohort_week, ((a.w - c.cohort_week) // 7)::INT AS week_offset, count(*) AS active
      FROM a JOIN c USING (member_id) GROUP BY ALL)
SELECT g.cohort_week, g.week_offset, g.cohort_size, coalesce(x.active, 0) AS active,
       coalesce(x.active, 0)::DOUBLE / g.cohort_size AS rate
FROM g LEFT JOIN x USING (cohort_week, week_offset)
"""


# --------------------------------------------------------------------------
# repeat_payer_share
# --------------------------------------------------------------------------

def repeat_payer_share(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the share of paying members who paid at least twice."""
    (payments,) = tables(spark, root, "payments")
    per_member = (_paid_by_member(payments)
                  .groupBy(month_start("created_at").alias("month"), "member_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    out = per_member.groupBy("month").agg(F.count(F.lit(1)).alias("payers"),
                                          F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_payers"))
    return out.withColumn("repeat_share", F.col("repeat_payers") / F.col("payers"))


REPEAT_PAYER_SHARE_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
m AS (SELECT date_trunc('month', created_at)::DATE AS month, member_id, count(*) AS n FROM paid
      WHERE member_id IS NOT NULL GROUP BY ALL)
SELECT month, count(*) AS payers, count(*) FILTER (WHERE n >= 2) AS repeat_payers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_share
FROM m GROUP BY 1
"""


# --------------------------------------------------------------------------
# inactive_members
# --------------------------------------------------------------------------

def inactive_members(spark: SparkSession, root: str, run_date: str = "2026-03-23 00:00",
                     days: int = 90) -> DataFrame:
    """Members who have not paid in the ``days`` before the run date, with their last payment."""
    members, payments = tables(spark, root, "members", "payments")
    d = parse_day(run_date)
    since = ts_literal(d - dt.timedelta(days=days))
    last_paid = (_paid_by_member(payments).where(F.col("created_at") < ts_literal(d))
                 .groupBy("member_id").agg(F.max("created_at").alias("last_paid_at")))
    return (members.where(F.col("signup_at") < since)
                   .select("member_id", "member_no")
                   .join(last_paid, "member_id", "left")
                   .where(F.col("last_paid_at").isNull() | (F.col("last_paid_at") < since)))


INACTIVE_MEMBERS_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
l AS (SELECT member_id, max(created_at) AS last_paid_at FROM paid
      WHERE member_id IS NOT NULL AND created_at < TIMESTAMP '2026-03-23' GROUP BY 1)
SELECT m.member_id, m.member_no, l.last_paid_at FROM members m LEFT JOIN l USING (member_id)
WHERE m.signup_at < TIMESTAMP '2026-03-23' - INTERVAL 90 DAY
  AND (l.last_paid_at IS NULL OR l.last_paid_at < TIMESTAMP '2026-03-23' - INTERVAL 90 DAY)
"""


# --------------------------------------------------------------------------
# new_vs_returning_payers
# --------------------------------------------------------------------------

def new_vs_returning_payers(spark: SparkSession, root: str) -> DataFrame:
    """Each week's paying members split into first-time, returning and reactivated."""
    (payments,) = tables(spark, root, "payments")
    weeks = (_paid_by_member(payments)
             .select("member_id", week_start("created_at").alias("week_start")).distinct())
    prev = F.lag("week_start").over(Window.partitionBy("member_id").orderBy("week_start"))
    kinds = weeks.withColumn("prev", prev)
    return kinds.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("payers"),
        F.count(F.when(F.col("prev").isNull(), 1)).alias("new_payers"),
        F.count(F.when(F.col("prev") == F.date_sub("week_start", 7), 1)).alias("returning"),
        F.count(F.when(F.col("prev") < F.date_sub("week_start", 7), 1)).alias("reactivated"))


NEW_VS_RETURNING_PAYERS_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
w AS (SELECT DISTINCT member_id, date_trunc('week', created_at)::DATE AS week_start FROM paid WHERE member_id IS NOT NULL),
k AS (SELECT *, lag(week_start) OVER (PARTITION BY member_id ORDER BY week_start) AS prev FROM w)
SELECT week_start, count(*) AS payers, count(*) FILTER (WHERE prev IS NULL) AS new_payers,
       count(*) FILTER (WHERE prev = week_start - INTERVAL 7 DAY) AS returning,
       count(*) FILTER (WHERE prev < week_start - INTERVAL 7 DAY) AS reactivated
FROM k GROUP BY 1
"""


# --------------------------------------------------------------------------
# referral_counts
# --------------------------------------------------------------------------

def referral_counts(spark: SparkSession, root: str) -> DataFrame:
    """Members referred by each referrer and what those members paid."""
    members, payments = tables(spark, root, "members", "payments")
    per_member = (_paid_by_member(payments, ["amount"]).groupBy("member_id")
                  .agg(F.sum("amount").alias("amt")))
    referred = members.where(F.col("referrer_id").isNotNull()).select("member_id", "referrer_id")
    return (referred.join(per_member.withColumn("paid", F.lit(True)), "member_id", "left")
                    .groupBy("referrer_id")
                    .agg(F.count(F.lit(1)).alias("referred"),
                         F.count("paid").alias("referred_payers"),
                         money_sum("amt").alias("referred_amount")))


REFERRAL_COUNTS_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
p AS (SELECT member_id, sum(amount) AS amt FROM paid WHERE member_id IS NOT NULL GROUP BY 1)
SELECT m.referrer_id, count(*) AS referred, count(p.member_id) AS referred_payers,
       coalesce(sum(p.amt), 0)::DECIMAL(22,2) AS referred_amount
FROM members m LEFT JOIN p USING (member_id) WHERE m.referrer_id IS NOT NULL GROUP BY 1
"""


def referral_downline(spark: SparkSession, root: str) -> DataFrame:
    """For each referrer: members referred directly, all members brought in over any number
    of referrals, and how many referrals deep that goes."""
    (members,) = tables(spark, root, "members")
    found = below(members, "member_id", "referrer_id")
    return found.select(F.col("node").alias("referrer_id"), "direct", F.col("below").alias("downline"), "depth")


REFERRAL_DOWNLINE_SQL = """
WITH RECURSIVE up AS (
    SELECT member_id, referrer_id AS r, 1 AS steps, [member_id, referrer_id] AS seen FROM members
    WHERE referrer_id IS NOT NULL AND referrer_id <> member_id
    UNION ALL
    SELECT u.member_id, m.referrer_id, steps + 1, list_append(seen, m.referrer_id) FROM up u JOIN members m ON m.member_id = u.r
    WHERE m.referrer_id IS NOT NULL AND NOT list_contains(seen, m.referrer_id))
SELECT r AS referrer_id, count(*) FILTER (WHERE steps = 1) AS direct, count(*) AS downline, max(steps)::INT AS depth
FROM up GROUP BY r
"""


# --------------------------------------------------------------------------
# change feed helpers
# --------------------------------------------------------------------------

def distinct_changes(member_updates: DataFrame) -> DataFrame:
    """The change feed with each repeated change_id once (repeats are identical rows)."""
    return member_updates.dropDuplicates(["change_id"])


def change_order():
    """Changes take effect by changed_at, then change_id."""
    return F.struct("changed_at", "change_id")


# --------------------------------------------------------------------------
# member_level_changes_weekly
# --------------------------------------------------------------------------

def level_rank(col) -> F.Column:
    lvl = lower_trim(col)
    expr = F.lit(None).cast("int")
    for name, rank in LEVEL_RANKS.items():
        expr = F.when(lvl == name, F.lit(rank)).otherwise(expr)
    return expr


def member_level_changes_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly counts of level upgrades and downgrades from the change feed."""
    (updates,) = tables(spark, root, "member_updates")
    ch = distinct_changes(updates).select("member_id", "change_id", "changed_at",
                                          level_rank("level").alias("rank"))
    prev = F.lag("rank").over(Window.partitionBy("member_id").orderBy("changed_at", "change_id"))
    ch = ch.withColumn("prev", prev)
    return ch.groupBy(week_start("changed_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col("rank") > F.col("prev"), 1)).alias("upgrades"),
        F.count(F.when(F.col("rank") < F.col("prev"), 1)).alias("downgrades"))


MEMBER_LEVEL_CHANGES_WEEKLY_SQL = """
WITH u AS (SELECT DISTINCT * FROM member_updates),
r AS (SELECT *, CASE lower(trim(level)) WHEN 'bronze' THEN 1 WHEN 'silver' THEN 2 WHEN 'gold' THEN 3
                     WHEN 'platinum' THEN 4 END AS rank FROM u),
k AS (SELECT *, lag(rank) OVER (PARTITION BY member_id ORDER BY changed_at, change_id) AS prev FROM r)
SELECT date_trunc('week', changed_at)::DATE AS week_start, count(*) AS n_changes,
       count(*) FILTER (WHERE rank > prev) AS upgrades, count(*) FILTER (WHERE rank < prev) AS downgrades
FROM k GROUP BY 1
"""


# --------------------------------------------------------------------------
# member_snapshot_merge
# --------------------------------------------------------------------------

def last_changes(member_updates: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Each member's deciding change (last by changed_at, then change_id) at or before ``cutoff``."""
    ch = distinct_changes(member_updates)
    if cutoff is not None:
        ch = ch.where(F.col("changed_at") <= ts_literal(parse_day(cutoff)))
    return (ch.groupBy("member_id")
              .agg(F.max_by(F.struct("op", "level", "city", "nickname"), change_order()).alias("c"))
              .select("member_id", "c.op", "c.level", "c.city", "c.nickname"))


def merge_snapshot(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each member's deciding change to the snapshot: D removes, I and U set the text columns."""
    snap = members.select(*SNAPSHOT_COLUMNS)
    ch = changes.select("member_id", "op", F.col("level").alias("c_level"), F.col("city").alias("c_city"),
                        F.col("nickname").alias("c_nickname"))
    merged = snap.join(ch, "member_id", "full_outer")
    changed = F.col("op").isNotNull()
    out = merged.where(~changed | (F.col("op") != "D")).select(
        "member_id", "member_no",
        F.when(changed, F.col("c_nickname")).otherwise(F.col("nickname")).alias("nickname"),
        "gender",
        F.when(changed, F.col("c_city")).otherwise(F.col("city")).alias("city"),
        F.when(changed, F.col("c_level")).otherwise(F.col("level")).alias("level"),
        "signup_at", "birth_date", "referrer_id")
    return out


def member_snapshot_merge(spark: SparkSession, root: str, cutoff: str | None = None,
                          table_dir: str | None = None) -> DataFrame:
    """The member snapshot with the change feed applied up to ``cutoff`` (all changes by default),
    written as a new version of the table at ``table_dir`` (by default a new work folder)."""
    members, updates = tables(spark, root, "members", "member_updates")
    merged = merge_snapshot(members, last_changes(updates, cutoff))
    path = write_version(merged, table_dir or new_work_dir(spark, "member-snapshot"))
    return spark.read.schema(merged.schema).parquet(path)


MEMBER_SNAPSHOT_MERGE_SQL = """
WITH u AS (SELECT DISTINCT * FROM member_updates),
l AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT coalesce(m.member_id, l.member_id) AS member_id, m.member_no,
       CASE WHEN l.op IS NOT NULL THEN l.nickname ELSE m.nickname END AS nickname, m.gender,
       CASE WHEN l.op IS NOT NULL THEN l.city ELSE m.city END AS city,
       CASE WHEN l.op IS NOT NULL THEN l.level ELSE m.level END AS level,
       m.signup_at, m.birth_date, m.referrer_id
FROM members m FULL OUTER JOIN l ON l.member_id = m.member_id
WHERE l.op IS NULL OR l.op <> 'D'
"""


# --------------------------------------------------------------------------
# payment_level_asof
# --------------------------------------------------------------------------

def level_timeline(members: DataFrame, member_updates: DataFrame) -> DataFrame:
    """Per member, the level valid in [valid_from, valid_to): the snapshot level from the
    beginning of time, then each change's level (null after a delete) until the next change."""
    base = members.select("member_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                          F.lit(None).cast("bigint").alias("change_id"), "level")
    ch = distinct_changes(member_updates).select(
        "member_id", F.col("changed_at").alias("valid_from"), "change_id",
        F.when(F.col("op") == "D", F.lit(None)).otherwise(F.col("level")).alias("level"))
    tl = base.unionByName(ch)
    w = Window.partitionBy("member_id").orderBy(F.col("valid_from").asc_nulls_first(), "change_id")
    return tl.withColumn("valid_to", F.lead("valid_from").over(w))


def payment_level_asof(spark: SparkSession, root: str) -> DataFrame:
    """Weekly paid amount by the payer's member level at the moment of payment.

    An as-of join written as an equi-join on member_id plus a validity
    interval: each payment meets only the few timeline rows of its member.
    Adaptive execution splits the corporate member's skewed partition.
    """
    payments, members, updates = tables(spark, root, "payments", "members", "member_updates")
    paid = _paid_by_member(payments, ["amount"])
    tl = level_timeline(members, updates)
    cond = ((paid["member_id"] == tl["member_id"])
            & (tl["valid_from"].isNull() | (tl["valid_from"] <= paid["created_at"]))
            & (tl["valid_to"].isNull() | (paid["created_at"] < tl["valid_to"])))
    joined = paid.join(tl, cond, "left")
    return (joined.groupBy(week_start(paid["created_at"]).alias("week_start"),
                           lower_trim(tl["level"]).alias("level"))
                  .agg(F.count(F.lit(1)).alias("n_payments"), money_sum(paid["amount"]).alias("amount")))


PAYMENT_LEVEL_ASOF_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
u AS (SELECT DISTINCT * FROM member_updates),
p AS (SELECT * FROM paid WHERE member_id IS NOT NULL),
lc AS (SELECT p.payment_id, CASE WHEN u.op = 'D' THEN NULL ELSE u.level END AS lvl
       FROM p JOIN u ON u.member_id = p.member_id AND u.changed_at <= p.created_at
       QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY u.changed_at DESC, u.change_id DESC) = 1),
x AS (SELECT p.created_at, p.amount, CASE WHEN lc.payment_id IS NOT NULL THEN lc.lvl ELSE m.level END AS level
      FROM p LEFT JOIN lc USING (payment_id) LEFT JOIN members m ON m.member_id = p.member_id)
SELECT date_trunc('week', created_at)::DATE AS week_start, lower(trim(level)) AS level, count(*) AS n_payments,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount
FROM x GROUP BY ALL
"""


# --------------------------------------------------------------------------
# member_rfm_scores
# --------------------------------------------------------------------------

def member_rfm_scores(spark: SparkSession, root: str, run_date: str = "2026-03-23") -> DataFrame:
    """Scores from 1 to 5 of how recently, how often and how much each member paid before the run date.

    A score is the fifth of all paying members that a member's value falls
    into; equal values share a score.
    """
    (payments,) = tables(spark, root, "payments")
    paid = paid_payments(payments, ["payment_id", "member_id", "amount", "created_at"])
    paid = paid.where(F.col("member_id").isNotNull() & (F.col("created_at") < ts_literal(parse_day(run_date))))
    per_member = paid.groupBy("member_id").agg(
        F.max("created_at").alias("last_payment_at"), F.count(F.lit(1)).alias("n_payments"),
        money_sum("amount").alias("amount"))
    measures = {"recency": wall_micros("last_payment_at"), "frequency": F.col("n_payments"), "monetary": F.col("amount")}
    values = per_member.select("*", F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), c.cast("decimal(24,2)").alias("v"))
        for name, c in measures.items()])).alias("m")).select(*per_member.columns, "m.*")
    positions = rank_positions(values, ["measure"], "v")
    scores = positions.select("measure", "v", (1 + F.floor(5 * F.col("below") / F.col("n"))).cast("int").alias("score"))
    return join_on_keys(values, scores, ["measure", "v"]).groupBy(*per_member.columns).agg(
        *[F.max(F.when(F.col("measure") == name, F.col("score"))).alias(name) for name in measures])


MEMBER_RFM_SCORES_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
m AS (SELECT member_id, max(created_at) AS last_payment_at, count(*) AS n_payments,
             coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount
      FROM paid WHERE member_id IS NOT NULL AND created_at < TIMESTAMP '2026-03-23' GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_payment_at) - 1) // count(*) OVER ())::INT AS recency,
       (1 + 5 * (rank() OVER (ORDER BY n_payments) - 1) // count(*) OVER ())::INT AS frequency,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS monetary
FROM m
"""
