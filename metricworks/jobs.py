"""Registry of the jobs available from the command line, grouped by category."""

from metricworks.plans.billing import audit, bills, loads, price_changes, usage
from metricworks.plans.conversion import enrolment, events
from metricworks.plans.conversion import readout as conversion_readout
from metricworks.plans.delivery import audience, cities, dashboard, earnings
from metricworks.plans.games import catalog
from metricworks.plans.games.ingest import game_catalog_csv_ingest
from metricworks.plans.listings import fence, market, slow_sale
from metricworks.plans.monetisation import players, purchases
from metricworks.plans.quality import orders, tables, types
from metricworks.plans.sessions import planning, validity
from metricworks.plans.sessions import readout as session_readout
from metricworks.plans.startups import companies, funding, people, records
from metricworks.plans.tickets import demand, devices, leaders, prepare
from metricworks.plans.tickets.ingest import ticket_orders_csv_ingest
from metricworks.streaming.attribution import stream_conversion_attribution
from metricworks.streaming.delivery import stream_delivery_daily_metrics
from metricworks.streaming.events import stream_event_dedup
from metricworks.streaming.monitor import stream_experiment_monitor

JOBS_BY_CATEGORY = {
    "data quality": (
        types.csv_inferred_ingest,
        types.table_numeric_narrowing,
        tables.table_profile,
        tables.table_profile_report,
        tables.nested_field_profile,
        tables.column_null_profile,
        tables.text_column_type_check,
        tables.category_value_counts,
        tables.duplicate_stats,
        tables.single_enrolment_users,
        orders.numeric_describe,
        orders.revenue_box_stats,
        orders.approx_revenue_quantiles,
        orders.revenue_sign_audit,
        orders.duplicate_order_groups,
    ),
    "ticket sales": (
        ticket_orders_csv_ingest,
        prepare.ticket_orders_prepare,
        prepare.ticket_cleaning_row_loss,
        demand.ticket_monthly_volume,
        demand.ticket_season_mix,
        demand.ticket_unit_revenue_change,
        demand.ticket_daily_kpis,
        demand.ticket_weekly_cycle,
        leaders.ticket_region_leaderboard,
        leaders.ticket_partner_leaderboard,
        devices.ticket_device_overlap,
        devices.ticket_device_audience_mix,
        devices.ticket_buyer_box_stats,
        devices.ticket_device_test,
    ),
    "conversion experiments": (
        events.zipped_events_ingest,
        events.event_type_overview,
        events.experiment_events_clean,
        events.heavy_users_refresh,
        events.events_per_user_distribution,
        events.missing_details_by_event,
        events.approx_active_users,
        enrolment.experiment_contaminated_users,
        enrolment.experiment_audience_overlap,
        enrolment.experiment_arm_balance,
        enrolment.experiment_sample_ratio_check,
        enrolment.experiment_planned_split_check,
        enrolment.experiment_enrolment_periods,
        conversion_readout.attribution_window_events,
        conversion_readout.conversion_experiment_plan,
        conversion_readout.conversion_experiment_readout,
        conversion_readout.conversion_funnel_by_arm,
        conversion_readout.conversion_tests_by_segment,
        conversion_readout.conversion_adjusted_effect,
    ),
    "session experiments": (
        planning.most_active_user_sessions,
        planning.session_daily_registration,
        planning.session_history_page_depth,
        planning.session_daily_success,
        planning.session_experiment_plan,
        planning.sample_size_grid,
        validity.repeated_sessions,
        validity.session_false_alarm_rate,
        validity.session_first_day_check,
        validity.session_covariate_balance,
        session_readout.session_experiment_readout,
        session_readout.session_depth_tests_by_segment,
        session_readout.session_lift_user_interval,
    ),
    "food delivery": (
        dashboard.delivery_dashboard_refresh,
        audience.delivery_dau,
        audience.delivery_daily_conversion,
        audience.delivery_retention,
        audience.delivery_cohort_retention,
        audience.delivery_weekly_cohort_retention,
        earnings.delivery_average_order_value,
        earnings.delivery_top_restaurants,
        earnings.delivery_top_dishes,
        cities.city_spend_distribution,
        cities.two_city_spend_test,
    ),
    "start-ups": (
        companies.startup_companies_split,
        companies.startup_funding_rounds,
        records.startup_records_prepare,
        funding.startup_round_size_by_year,
        funding.startup_funding_profile,
        funding.startup_status_rounds,
        funding.small_segment_rank_tests,
        funding.startup_category_prices,
        funding.startup_token_deal_outliers,
        people.startup_headcount_quantiles,
        people.startup_education_gaps,
        people.startup_username_key_check,
    ),
    "game catalogue": (
        game_catalog_csv_ingest,
        catalog.game_catalog_prepare,
        catalog.game_catalog_duplicate_rows,
        catalog.game_sales_imputation,
        catalog.game_score_bands,
        catalog.game_top_platforms,
    ),
    "in-game purchases": (
        players.payer_share_by_race,
        players.monetisation_funnel,
        players.spend_by_payer_flag,
        players.purchase_frequency_tiers,
        purchases.purchase_amount_summary,
        purchases.item_popularity,
        purchases.purchase_wait_distribution,
    ),
    "property listings": (
        fence.listing_outlier_fence,
        market.listing_time_on_market,
        market.listing_seasonality,
        market.listing_locality_liquidity,
        slow_sale.listing_slow_sale_model,
        slow_sale.listing_slow_sale_scores,
    ),
    "mobile billing": (
        audit.sorted_table_preview,
        audit.subscriber_base_audit,
        audit.subscriber_plan_conflicts,
        audit.call_records_audit,
        audit.peak_call_days,
        usage.monthly_usage,
        bills.monthly_bills,
        loads.monthly_bills_upsert,
        price_changes.tariff_change_bills,
        bills.plan_revenue,
        bills.plan_overpayment,
        bills.plan_switch_savings,
    ),
    "streams": (
        stream_event_dedup,
        stream_conversion_attribution,
        stream_experiment_monitor,
        stream_delivery_daily_metrics,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
