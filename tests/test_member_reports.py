"""Member reports against DuckDB statements of the same results."""

import pytest

from tallyspark.plans import members as M
from tests.compare import assert_same, data_dir, duck

CASES = [
    (M.new_members_weekly, M.NEW_MEMBERS_WEEKLY_SQL),
    (M.member_cohort_retention, M.MEMBER_COHORT_RETENTION_SQL),
    (M.repeat_payer_share, M.REPEAT_PAYER_SHARE_SQL),
    (M.inactive_members, M.INACTIVE_MEMBERS_SQL),
    (M.new_vs_returning_payers, M.NEW_VS_RETURNING_PAYERS_SQL),
    (M.referral_counts, M.REFERRAL_COUNTS_SQL),
    (M.member_level_changes_weekly, M.MEMBER_LEVEL_CHANGES_WEEKLY_SQL),
    (M.member_snapshot_merge, M.MEMBER_SNAPSHOT_MERGE_SQL),
    (M.payment_level_asof, M.PAYMENT_LEVEL_ASOF_SQL),
    (M.member_rfm_scores, M.MEMBER_RFM_SCORES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same(query(spark, root), duck(root), sql)
