"""Schemas of the raw input tables read by the jobs."""

from metricworks.sources.inputs import InputTable

TICKET_ORDERS = InputTable(
    "ticket_orders",
    """
    order_id bigint, user_id string, created_dt_msk date, created_ts_msk timestamp_ntz,
    event_id bigint, cinema_circuit string, age_limit int, currency_code string,
    device_type_canonical string, revenue double, service_name string, tickets_count int,
    total double, days_since_prev double
    """,
)

TICKET_EVENTS = InputTable(
    "ticket_events",
    """
    event_id bigint, event_name string, event_type_description string, event_type_main string,
    organizers string, region_name string, city_name string, city_id bigint, venue_id bigint,
    venue_name string, venue_address string
    """,
)

FX_RATES = InputTable(
    "fx_rates", "rate_date date, nominal int, curs double, cdx string"
)

AB_PARTICIPANTS = InputTable(
    "ab_participants",
    "user_id string, test_group string, ab_test string, device string",
)

AB_PLAN = InputTable(
    "ab_plan", "plan_id bigint, ab_test string, test_group string, weight int"
)

AB_EVENTS = InputTable(
    "ab_events",
    "user_id string, event_dt timestamp_ntz, event_name string, details string",
)

APP_SESSIONS = InputTable(
    "app_sessions",
    """
    user_id string, session_id string, session_date date, session_start_ts timestamp_ntz,
    install_date date, session_number int, registration_flag int, page_counter int,
    region string, device string, test_group string
    """,
)

DELIVERY_EVENTS = InputTable(
    "delivery_events",
    """
    user_id string, log_date date, first_date date, event_name string, city_name string,
    order_id bigint, rest_id string, object_id bigint, revenue decimal(10,2),
    commission decimal(4,3), chain_name string, cuisine string, dish_name string, spicy int,
    fish int, meat int
    """,
)

COMPANY_ROUNDS = InputTable(
    "company_rounds",
    """
    line_no bigint, company_id bigint, company_name string, category_code string, status string,
    founded_at string, closed_at string, web_domain string, network_username string,
    country_code string, investment_rounds int, funding_rounds int, funding_total double,
    milestones int, funding_round_id bigint, company_id_incomplete bigint, funded_at string,
    funding_round_type string, raised_amount double, pre_money_valuation double,
    participants int, is_first_round int, is_last_round int,
    deals array<struct<deal_id bigint, term_code string, price_amount bigint, acquired_at string>>,
    staff array<struct<person_id bigint, network_username string, institutions array<string>>>
    """,
)

GAME_CATALOG = InputTable(
    "game_catalog",
    """
    game_name string, platform string, year_of_release double, genre string, na_sales double,
    eu_sales string, jp_sales string, other_sales double, critic_score double, user_score string,
    rating string
    """,
)

FLAT_LISTINGS = InputTable(
    "flat_listings",
    """
    listing_id bigint, city string, settlement_type string, first_day_exposition date,
    days_exposition double, last_price double, total_area double, living_area double, rooms int,
    balcony int, ceiling_height double, floor_no int, floors_total int, is_apartment int,
    open_plan int, airports_nearest double, parks_around3000 int, ponds_around3000 int
    """,
)

SUBSCRIBERS = InputTable(
    "subscribers",
    """
    user_id bigint, age int, first_name string, last_name string, city string, reg_date date,
    churn_date date, tariff string
    """,
)

USAGE_RECORDS = InputTable(
    "usage_records",
    """
    record_id bigint, user_id bigint, meter string, usage_date date, duration decimal(10,2),
    mb_used decimal(10,2)
    """,
)

TARIFFS = InputTable(
    "tariffs",
    """
    price_id bigint, tariff_name string, valid_from date, monthly_fee decimal(10,2),
    minutes_included int, mb_included int, messages_included int, price_per_minute decimal(10,2),
    price_per_gb decimal(10,2), price_per_message decimal(10,2)
    """,
)

PLAYERS = InputTable("players", "player_id bigint, is_payer boolean, race_id int")

RACES = InputTable("races", "race_id int, race string")

ITEMS = InputTable("items", "item_id bigint, item_name string")

PURCHASES = InputTable(
    "purchases", "player_id bigint, item_id bigint, purchase_date date, amount double"
)
