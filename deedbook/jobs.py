"""Registry of batch jobs by name. Each job takes a SparkSession and a source, and returns a DataFrame."""

from deedbook.analysis import moves, offices, prices, visitors
from deedbook.models import forecasts, recommendations, schools, segments
from deedbook.plans import directory, preview, staging_jobs, table_jobs, warehouse_jobs
from deedbook.quality import audits, consolidation, duplicates, feed, purges, reconcile
from deedbook.reports import clients, market, profit, publish

JOBS = {
    job.__name__: job
    for job in (
        warehouse_jobs.warehouse_create_schema,
        warehouse_jobs.warehouse_incremental_load,
        warehouse_jobs.warehouse_next_delivery,
        warehouse_jobs.warehouse_reset_load,
        warehouse_jobs.feed_to_agent_scorecard,
        warehouse_jobs.refresh_state_dashboard,
        warehouse_jobs.feed_to_reports,
        warehouse_jobs.audit_loaded_warehouse,
        preview.preview_load_changes,
        directory.refresh_school_tiers,
        profit.agent_scorecard,
        clients.buyer_value_quartiles,
        profit.office_monthly_growth,
        market.neighborhood_price_per_sqft,
        market.listing_conversion,
        market.school_tier_prices,
        clients.cross_sell_clients,
        market.open_house_turnout,
        profit.expense_breakdown,
        profit.state_market_dashboard,
        publish.publish_reports,
        publish.export_deal_facts,
        staging_jobs.normalize_states,
        staging_jobs.normalize_prices,
        staging_jobs.validate_feed,
        staging_jobs.load_staging,
        staging_jobs.upsert_staging,
        staging_jobs.strict_staging_load,
        table_jobs.load_zip_codes,
        table_jobs.load_neighborhoods,
        table_jobs.load_schools,
        table_jobs.merge_offices,
        table_jobs.merge_agents,
        table_jobs.merge_clients,
        table_jobs.load_assignments,
        table_jobs.resolve_feed,
        table_jobs.unresolved_feed_rows,
        table_jobs.merge_properties,
        table_jobs.load_property_features,
        table_jobs.merge_school_proximity,
        table_jobs.merge_listings,
        table_jobs.load_appointments,
        table_jobs.merge_open_houses,
        table_jobs.merge_attendees,
        table_jobs.merge_deals,
        table_jobs.load_participants,
        table_jobs.merge_revenues,
        table_jobs.merge_expenses,
        audits.audit_required_fields,
        audits.audit_repeated_keys,
        audits.audit_field_bounds,
        audits.audit_references,
        purges.delete_properties_restrict,
        purges.delete_listings_cascade,
        purges.delete_deals_cascade,
        purges.delete_agents_set_null,
        purges.delete_clients,
        feed.feed_correction_log,
        feed.feed_conflicts,
        feed.listing_history,
        feed.superseded_listings,
        feed.approx_feed_hot_keys,
        reconcile.reconcile_commissions,
        reconcile.reconcile_attendance,
        reconcile.reconcile_listing_status,
        duplicates.client_identity_groups,
        consolidation.consolidate_clients,
        duplicates.match_property_addresses,
        offices.profit_rollup,
        offices.top_agents_per_office,
        offices.office_yearly_growth,
        prices.neighborhood_price_trend,
        prices.comparable_sales,
        prices.approx_price_quantiles,
        visitors.open_house_buyer_funnel,
        visitors.approx_visitor_reach,
        moves.move_chains,
        forecasts.sale_price_model,
        forecasts.listing_conversion_model,
        forecasts.days_to_close_model,
        schools.school_premium_fit,
        segments.buyer_segments,
        recommendations.listing_recommendations,
    )
}
