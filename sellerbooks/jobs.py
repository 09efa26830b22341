"""Registry of the jobs that run on a data folder, keyed by name."""

from sellerbooks.plans import (
    ad_insights,
    attribution,
    audits,
    catalog,
    estimates,
    incremental,
    intake,
    ledger,
    period_close,
    predictions,
    profitability,
    refunds,
    reports,
    statements,
)
from sellerbooks.streaming import ads, ingest, settlements

_ALL_JOBS = (
    reports.ad_spend_report,
    reports.product_ad_report,
    reports.display_ad_report,
    reports.campaign_ad_report,
    reports.settlement_summary,
    reports.campaign_ad_report_legacy,
    reports.settlement_summary_legacy,
    period_close.period_close_run,
    period_close.monthly_close,
    intake.report_manifest,
    intake.ingest_audit,
    intake.ad_files_load,
    intake.settlement_files_load,
    intake.workbook_cells,
    intake.header_drift,
    intake.file_layouts,
    intake.duplicate_report_files,
    intake.missing_reports,
    catalog.product_lookups,
    catalog.model_variants,
    catalog.catalog_restatement,
    catalog.uncatalogued_skus,
    catalog.product_identity_groups,
    catalog.similar_sku_suggestions,
    attribution.campaign_sku_split,
    attribution.campaign_name_trace,
    attribution.fuzzy_model_lookup,
    attribution.ad_model_resolution,
    attribution.ad_model_completeness,
    attribution.ad_spend_history,
    attribution.ad_performance_rollup,
    attribution.shared_campaign_groups,
    ad_insights.product_ad_exclusions,
    ad_insights.product_ad_trend,
    ad_insights.wasted_ad_spend,
    ad_insights.ad_spend_response,
    ledger.settlement_normalize,
    ledger.transaction_classes,
    ledger.unclassified_transactions,
    ledger.settlement_ledger,
    ledger.transaction_times,
    ledger.overlap_dedupe,
    statements.settlement_statement,
    statements.settlement_statement_legacy,
    statements.legacy_statement_gap,
    statements.statement_export,
    statements.overhead_pools,
    statements.overhead_allocation,
    statements.overhead_pivot,
    audits.amount_quarantine,
    audits.row_total_check,
    audits.rule_usage_audit,
    audits.statement_reconciliation,
    audits.payout_reconciliation,
    audits.ad_charge_reconciliation,
    audits.fulfillment_fee_outliers,
    profitability.model_margin_after_ads,
    profitability.organic_sales_share,
    profitability.fee_burden_rollup,
    profitability.model_period_trend,
    profitability.model_abc_ranking,
    profitability.tax_by_destination,
    profitability.daily_sales_and_ad_spend,
    refunds.refund_order_match,
    refunds.refund_rate_by_cohort,
    incremental.catalog_merge,
    incremental.ad_redelivery_upsert,
    incremental.statement_redelivery_upsert,
    estimates.approx_distinct_orders,
    estimates.approx_order_value_quantiles,
    estimates.approx_heavy_skus,
    predictions.ad_conversion_model,
    predictions.refund_risk_scores,
    predictions.transaction_class_suggestions,
    predictions.model_demand_forecast,
    predictions.campaign_model_matcher,
    ingest.stream_folder_ingest,
    ads.stream_ad_spend,
    ads.stream_daily_ad_performance,
    settlements.stream_settlement_statement,
    settlements.stream_transaction_dedupe,
    settlements.stream_unclassified_alerts,
    settlements.stream_refund_watch,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
