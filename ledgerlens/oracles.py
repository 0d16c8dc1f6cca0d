"""DuckDB statements that state what each job returns, used to test the jobs.

Each constant lives beside the operator it checks; this module only gathers
them by job name. Every statement reads the raw source tables registered as
views under their own names.
"""

from ledgerlens.operators import breakdown, habits, ledger, member_states, members, products, quality, redemptions, reports, spans
from ledgerlens.plans import erasure, history, profile, retention

ORACLE_SQL: dict[str, str] = {
    "normalized_transactions": ledger.NORMALIZED_TRANSACTIONS_SQL,
    "trailing_window_transactions": ledger.TRAILING_WINDOW_TRANSACTIONS_SQL,
    "transaction_counts": ledger.TRANSACTION_COUNTS_SQL,
    "customer_recency": ledger.CUSTOMER_RECENCY_SQL,
    "ledger_balance": ledger.LEDGER_BALANCE_SQL,
    "points_credited": ledger.POINTS_CREDITED_SQL,
    "points_debited": ledger.POINTS_DEBITED_SQL,
    "transaction_summary": ledger.TRANSACTION_SUMMARY_SQL,
    "engagement_ratio": ledger.ENGAGEMENT_RATIO_SQL,
    "recently_active_customers": ledger.RECENTLY_ACTIVE_CUSTOMERS_SQL,
    "dormant_customers": ledger.DORMANT_CUSTOMERS_SQL,
    "enriched_lines": products.ENRICHED_LINES_SQL,
    "product_usage": products.PRODUCT_USAGE_SQL,
    "product_category_usage": products.PRODUCT_CATEGORY_USAGE_SQL,
    "product_ranks": products.PRODUCT_RANKS_SQL,
    "top_products": products.TOP_PRODUCTS_SQL,
    "top_product_categories": products.TOP_PRODUCT_CATEGORIES_SQL,
    "top_products_active_only": products.TOP_PRODUCTS_ACTIVE_ONLY_SQL,
    "weekday_activity": habits.WEEKDAY_ACTIVITY_SQL,
    "daypart_activity": habits.DAYPART_ACTIVITY_SQL,
    "weekday_ranks": habits.WEEKDAY_RANKS_SQL,
    "daypart_ranks": habits.DAYPART_RANKS_SQL,
    "top_weekday": habits.TOP_WEEKDAY_SQL,
    "top_daypart": habits.TOP_DAYPART_SQL,
    "weekday_daypart_heatmap": habits.WEEKDAY_DAYPART_HEATMAP_SQL,
    "customer_tenure": members.CUSTOMER_TENURE_SQL,
    "members_ingest": members.MEMBERS_INGEST_SQL,
    "inactive_customers": members.INACTIVE_CUSTOMERS_SQL,
    "reconcile_balances": members.RECONCILE_BALANCES_SQL,
    "orphan_transactions": members.ORPHAN_TRANSACTIONS_SQL,
    "registered_after_first_txn": members.REGISTERED_AFTER_FIRST_TXN_SQL,
    "platform_adoption": members.PLATFORM_ADOPTION_SQL,
    "cohort_retention": members.COHORT_RETENTION_SQL,
    "member_upsert": members.MEMBER_UPSERT_SQL,
    "member_history_scd2": members.MEMBER_HISTORY_SCD2_SQL,
    "ledger_ingest": quality.LEDGER_INGEST_SQL,
    "quarantined_transactions": quality.QUARANTINED_TRANSACTIONS_SQL,
    "ledger_quality_report": quality.LEDGER_QUALITY_REPORT_SQL,
    "duplicate_transactions": quality.DUPLICATE_TRANSACTIONS_SQL,
    "lines_ingest": quality.LINES_INGEST_SQL,
    "orphan_lines": quality.ORPHAN_LINES_SQL,
    "product_name_conflicts": quality.PRODUCT_NAME_CONFLICTS_SQL,
    "table_row_counts": quality.TABLE_ROW_COUNTS_SQL,
    "products_ingest": quality.PRODUCTS_INGEST_SQL,
    "source_share": reports.SOURCE_SHARE_SQL,
    "redemption_share": reports.REDEMPTION_SHARE_SQL,
    "daily_cumulative_report": reports.DAILY_CUMULATIVE_REPORT_SQL,
    "daily_points_liability": reports.DAILY_POINTS_LIABILITY_SQL,
    "monthly_active_customers": reports.MONTHLY_ACTIVE_CUSTOMERS_SQL,
    "customer_daily_rollup": reports.CUSTOMER_DAILY_ROLLUP_SQL,
    "longest_activity_streak": reports.LONGEST_ACTIVITY_STREAK_SQL,
    "balance_overdraft_events": reports.BALANCE_OVERDRAFT_EVENTS_SQL,
    "rfm_segments": reports.RFM_SEGMENTS_SQL,
    "most_frequent_products": reports.MOST_FREQUENT_PRODUCTS_SQL,
    "product_match_coverage": reports.PRODUCT_MATCH_COVERAGE_SQL,
    "product_group_mix": reports.PRODUCT_GROUP_MIX_SQL,
    "item_redemptions_monthly": reports.ITEM_REDEMPTIONS_MONTHLY_SQL,
    "user_profile": profile.USER_PROFILE_SQL,
    "user_profile_compact": profile.USER_PROFILE_COMPACT_SQL,
    "user_profile_all_customers": profile.USER_PROFILE_ALL_CUSTOMERS_SQL,
    "profile_with_platform_flags": profile.PROFILE_WITH_PLATFORM_FLAGS_SQL,
    "profile_version_diff": profile.PROFILE_VERSION_DIFF_SQL,
    "profile_snapshot_table": history.PROFILE_SNAPSHOT_TABLE_SQL,
    "profile_history_monthly": history.PROFILE_HISTORY_MONTHLY_SQL,
    "profile_diff": history.PROFILE_DIFF_SQL,
    "incremental_profile_refresh": history.INCREMENTAL_PROFILE_REFRESH_SQL,
    "redemption_basket_pairs": redemptions.REDEMPTION_BASKET_PAIRS_SQL,
    "points_ageing": redemptions.POINTS_AGEING_SQL,
    "item_recommendations": redemptions.ITEM_RECOMMENDATIONS_SQL,
    "ledger_member_states": member_states.LEDGER_MEMBER_STATES_SQL,
    "redemption_lead_up": spans.REDEMPTION_LEAD_UP_SQL,
    "earning_bursts": spans.EARNING_BURSTS_SQL,
    "activity_breakdown": breakdown.ACTIVITY_BREAKDOWN_SQL,
    "member_erasure": erasure.MEMBER_ERASURE_SQL,
    "churn_risk": retention.CHURN_RISK_SQL,
    "churn_training_set": retention.CHURN_TRAINING_SET_SQL,
    "profile_feature_drift": retention.PROFILE_FEATURE_DRIFT_SQL,
}
