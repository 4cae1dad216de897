"""Check that every deterministic query returns the same rows as its reference SQL."""

import pytest
from pyspark.sql import functions as F

from tarnmill.plans.audience import duckdb_sql as audience_sql
from tarnmill.plans.audience import queries as audience
from tarnmill.plans.housekeeping import duckdb_sql as housekeeping_sql
from tarnmill.plans.housekeeping import queries as housekeeping
from tarnmill.plans.orders import duckdb_sql as orders_sql
from tarnmill.plans.orders import queries as orders
from tarnmill.plans.places import duckdb_sql as places_sql
from tarnmill.plans.places import queries as places
from tarnmill.plans.posts import duckdb_sql as posts_sql
from tarnmill.plans.posts import queries as posts
from tarnmill.plans.shop import duckdb_sql as shop_sql
from tarnmill.plans.shop import queries as shop
from tarnmill.plans.trails import duckdb_sql as trails_sql
from tarnmill.plans.trails import queries as trails
from tarnmill.plans.vehicles import duckdb_sql as vehicles_sql
from tarnmill.plans.vehicles import queries as vehicles
from tarnmill.plans.world import duckdb_sql as world_sql
from tarnmill.plans.world import queries as world
from tarnmill.sources.table import Table
from tests.support import assert_matches_sql, executed_plans

REFERENCE_SQL = {
    audience.load_raw_logs: audience_sql.RAW_LOGS_SQL,
    audience.load_new_log_files: audience_sql.NEW_LOG_ROWS_SQL,
    audience.enrich_game_events: audience_sql.ENRICHED_EVENTS_SQL,
    audience.landing_to_dashboard: audience_sql.LANDED_HEATMAP_SQL,
    audience.stream_landed_events: audience_sql.LANDED_EVENT_COUNTS_SQL,
    audience.erase_test_gamer: audience_sql.ERASED_ROWS_SQL,
    audience.erase_raw_documents: audience_sql.ERASED_DOCUMENTS_SQL,
    audience.canary_merge_check: audience_sql.CANARY_COUNTS_SQL,
    audience.session_lengths: audience_sql.SESSION_LENGTHS_SQL,
    audience.session_heatmap: audience_sql.SESSION_HEATMAP_SQL,
    audience.approx_session_quantiles: audience_sql.SESSION_QUANTILES_SQL,
    audience.login_logout_sessions: audience_sql.PAIRED_SESSIONS_SQL,
    audience.peak_concurrent_sessions: audience_sql.HOURLY_PEAKS_SQL,
    audience.gamer_cities: audience_sql.GAMER_CITIES_SQL,
    audience.time_of_day_tally: audience_sql.TIME_OF_DAY_TALLY_SQL,
    audience.gamer_timelines: audience_sql.GAMER_TIMELINES_SQL,
    audience.find_gamer_events: audience_sql.FOUND_GAMER_EVENTS_SQL,
    audience.event_times_in_zones: audience_sql.TIMES_IN_ZONES_SQL,
    audience.locate_addresses: audience_sql.LOCATED_ADDRESSES_SQL,
    audience.lookup_one_address: audience_sql.LOOKED_UP_ADDRESSES_SQL,
    audience.ingest_status: audience_sql.INGEST_STATUS_SQL,
    audience.reconcile_layer_counts: audience_sql.LAYER_COUNTS_SQL,
    audience.enrichment_drop_reasons: audience_sql.DROP_REASONS_SQL,
    audience.feed_drift_profile: audience_sql.FEED_DRIFT_SQL,
    audience.duplicate_event_keys: audience_sql.DUPLICATE_KEYS_SQL,
    audience.late_arrival_report: audience_sql.LATE_ARRIVALS_SQL,
    audience.overlapping_ip_ranges: audience_sql.OVERLAPPING_RANGES_SQL,
    trails.type_trail_points: trails_sql.TYPED_POINTS_SQL,
    trails.trail_linestrings: trails_sql.WKT_LINES_SQL,
    trails.export_trails_geojson: trails_sql.GEOJSON_LINES_SQL,
    trails.closest_trail_points: trails_sql.CLOSEST_POINTS_SQL,
    trails.trail_networks: trails_sql.NETWORKS_SQL,
    trails.export_trail_point_table: trails_sql.EXPORTED_POINTS_SQL,
    trails.load_geojson_trails: trails_sql.FIRST_FEATURES_SQL,
    trails.flatten_geojson_features: trails_sql.FEATURE_POINTS_SQL,
    trails.load_wkt_routes: trails_sql.WKT_ROUTES_SQL,
    trails.trails_and_boundaries: trails_sql.ALL_TRAILS_SQL,
    trails.trails_bounding_polygon: trails_sql.BOUNDING_BOX_SQL,
    places.nearest_competitors: places_sql.COMPETITORS_SQL,
    places.bike_shop_distances: places_sql.BIKE_SHOP_DISTANCES_SQL,
    places.find_bookshops: places_sql.FOUND_BOOKSHOPS_SQL,
    places.places_along_trails: places_sql.PLACES_ALONG_TRAILS_SQL,
    places.nearest_bike_shops_to_trails: places_sql.NEAREST_BIKE_SHOPS_SQL,
    vehicles.load_vin_lookups: vehicles_sql.LOOKUP_CELLS_SQL,
    vehicles.preview_lot_files: vehicles_sql.FILE_PREVIEWS_SQL,
    vehicles.profile_lot_files: vehicles_sql.FILE_PROFILES_SQL,
    vehicles.load_lot_files_by_name: vehicles_sql.STOCK_RECORDS_SQL,
    vehicles.upsert_lot_deliveries: vehicles_sql.UPSERTED_STOCK_SQL,
    vehicles.decode_vins: vehicles_sql.DECODED_STOCK_SQL,
    vehicles.stock_by_model: vehicles_sql.STOCK_BY_MODEL_SQL,
    vehicles.backfill_lot_stock: vehicles_sql.BACKFILLED_STOCK_SQL,
    vehicles.undecoded_vin_reasons: vehicles_sql.UNDECODED_REASONS_SQL,
    posts.load_post_files_strict: posts_sql.ACCEPTED_FILES_SQL,
    posts.hashtags_normalized: posts_sql.HASHTAGS_SQL,
    posts.hashtags_from_post_files: posts_sql.FILE_HASHTAGS_SQL,
    posts.urls_normalized: posts_sql.LINKS_SQL,
    posts.first_hashtag_by_date: posts_sql.LEADING_HASHTAGS_SQL,
    posts.post_entities_json: posts_sql.ENTITY_SUMMARIES_SQL,
    posts.hashtag_pairs: posts_sql.HASHTAG_PAIRS_SQL,
    shop.load_sweatband_files: shop_sql.PRODUCT_FILE_RECORDS_SQL,
    shop.product_catalog: shop_sql.PRODUCT_CATALOG_SQL,
    shop.website_catalog: shop_sql.WEBSITE_CATALOG_SQL,
    shop.product_cards: shop_sql.PRODUCT_CARDS_SQL,
    shop.catalog_image_gaps: shop_sql.PICTURE_GAPS_SQL,
    shop.expiring_image_links: shop_sql.EXPIRING_LINKS_SQL,
    orders.load_fruit_options: orders_sql.FRUIT_OPTIONS_SQL,
    orders.place_orders: orders_sql.PLACED_ORDERS_SQL,
    orders.pending_orders: orders_sql.PENDING_ORDERS_SQL,
    orders.fulfil_orders: orders_sql.FULFILLED_ORDERS_SQL,
    orders.frequent_fruit_sets: orders_sql.FREQUENT_SETS_SQL,
    world.countries_with_regions: world_sql.COUNTRIES_WITH_REGIONS_SQL,
    world.country_currencies: world_sql.COUNTRY_CURRENCIES_SQL,
    world.mailing_area_codes: world_sql.MAILING_AREA_SQL,
    world.weather_history_days: world_sql.HISTORY_LENGTHS_SQL,
    world.cafe_weather_by_month: world_sql.MONTHLY_CAFE_WEATHER_SQL,
    housekeeping.list_stage_files: housekeeping_sql.FOLDER_SUMMARIES_SQL,
    housekeeping.table_inventory: housekeeping_sql.TABLE_INVENTORY_SQL,
}

# Columns to exclude from the comparison (run timestamps and free text), and columns to compare as JSON.
UNCOMPARED_COLUMNS = {
    audience.load_new_log_files: ["load_ltz"],
    posts.load_post_files_strict: ["problem"],
}
JSON_COLUMNS = {
    audience.load_raw_logs: ["raw_log"],
    trails.load_geojson_trails: ["geometry", "feature_properties"],
    posts.post_entities_json: ["entities_json"],
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_and_has_scalable_plan(spark, sf_dir, query):
    with executed_plans(spark) as plans:
        result = query(spark, sf_dir).drop(*UNCOMPARED_COLUMNS.get(query, ()))
        assert_matches_sql(
            result, REFERENCE_SQL[query], sf_dir, JSON_COLUMNS.get(query, ())
        )
    assert plans and not find_unscalable_operators(plans)


def test_detects_unscalable_operators_in_table_write_plans(spark, tmp_path):
    pairs = spark.range(3).join(
        spark.range(3).toDF("other"), F.col("id") < F.col("other")
    )
    with executed_plans(spark) as plans:
        Table.create_as(pairs, str(tmp_path)).read().count()
    assert find_unscalable_operators(plans) == ["BroadcastNestedLoopJoin"]


def find_unscalable_operators(plans):
    return [
        name for name in UNSCALABLE_OPERATORS if any(name in plan for plan in plans)
    ]
