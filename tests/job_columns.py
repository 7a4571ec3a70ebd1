"""Expected output schema of each job. Downstream consumers rely on the column names, order and types."""

EXPECTED_SCHEMAS = {
    "load_posts": (
        "id bigint, user_id bigint, title string, body string, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_characters": (
        "id bigint, name string, status string, species string, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_products": (
        "id bigint, stock bigint, weight bigint, minimum_order_quantity bigint, title string, description string, "
        "category string, sku string, warranty_information string, shipping_information string, "
        "availability_status string, return_policy string, barcode string, qr_code string, thumbnail string, "
        "brand string, price double, discount_percentage double, rating double, dimensions_width double, "
        "dimensions_height double, dimensions_depth double, tags string, images string, created_at timestamp, "
        "updated_at timestamp, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_product_reviews": (
        "product_id bigint, reviewer_name string, rating bigint, comment string, reviewer_email string, "
        "date timestamp, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_charges": (
        "id string, object_type string, currency string, status string, amount bigint, amount_captured bigint, "
        "amount_refunded bigint, created bigint, captured boolean, disputed boolean, livemode boolean, paid boolean, "
        "refunded boolean, balance_transaction string, calculated_statement_descriptor string, customer string, "
        "description string, payment_method string, receipt_email string, receipt_url string, "
        "billing_details_city string, billing_details_country string, billing_details_line1 string, "
        "billing_details_line2 string, billing_details_postal_code string, billing_details_state string, "
        "billing_details_email string, billing_details_name string, billing_details_phone string, "
        "billing_details_tax_id string, outcome_network_status string, outcome_risk_level string, "
        "outcome_seller_message string, outcome_type string, payment_method_details_type string, "
        "payment_method_details_card_brand string, payment_method_details_card_last4 string, "
        "payment_method_details_card_network string, payment_method_details_card_country string, "
        "payment_method_details_card_funding string, source_id string, source_brand string, source_last4 string, "
        "source_country string, source_funding string, outcome_risk_score bigint, "
        "payment_method_details_card_exp_month bigint, payment_method_details_card_exp_year bigint, "
        "source_exp_month bigint, source_exp_year bigint, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_tickers": (
        "ticker string, market string, locale string, active boolean, cik string, composite_figi string, "
        "currency_name string, name string, primary_exchange string, share_class_figi string, type string, "
        "last_updated_utc timestamp, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_weather_current": (
        "latitude double, longitude double, current_dt bigint, timezone string, current_weather_main string, "
        "current_weather_description string, current_weather_icon string, timezone_offset bigint, "
        "current_sunrise bigint, current_sunset bigint, current_pressure bigint, current_humidity bigint, "
        "current_clouds bigint, current_visibility bigint, current_wind_deg bigint, current_weather_id bigint, "
        "current_temp double, current_feels_like double, current_dew_point double, current_uvi double, "
        "current_wind_speed double, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_weather_minutely": (
        "latitude double, longitude double, minute_dt bigint, precipitation double, etl_created_at timestamp, "
        "etl_updated_at timestamp"
    ),
    "load_weather_hourly": (
        "latitude double, longitude double, hourly_dt bigint, temp double, feels_like double, dew_point double, "
        "uvi double, wind_speed double, wind_gust double, pop double, pressure bigint, humidity bigint, "
        "clouds bigint, visibility bigint, wind_deg bigint, weather_id bigint, weather_main string, "
        "weather_description string, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_weather_daily": (
        "latitude double, longitude double, daily_dt bigint, sunrise bigint, sunset bigint, moonrise bigint, "
        "moonset bigint, pressure bigint, humidity bigint, wind_deg bigint, clouds bigint, weather_id bigint, "
        "moon_phase double, dew_point double, wind_speed double, wind_gust double, pop double, uvi double, "
        "rain double, snow double, temp_day double, temp_min double, temp_max double, temp_night double, "
        "temp_eve double, temp_morn double, feels_like_day double, feels_like_night double, feels_like_eve double, "
        "feels_like_morn double, summary string, weather_main string, weather_description string, "
        "etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_transactions": (
        "transaction_id bigint, item_id bigint, quantity bigint, unit_price_cents bigint, product_sku string, "
        "etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_invoices": (
        "invoice_id bigint, line_item_id bigint, txn_id bigint, txn_date string, payment_method string, "
        "txn_amount double, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_lookups_by_path": (
        "id bigint, ip string, country string, city string, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_lookups_by_params": (
        "id bigint, ip string, country string, city string, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_all_sources": (
        "endpoint_name string, source_name string, run_at timestamp, outcome string, rows_published bigint, "
        "message string"
    ),
    "load_one_source": (
        "model string, endpoint_name string, runs_accepted bigint, runs_refused bigint, target_rows bigint, "
        "updated_rows bigint"
    ),
    "load_charges_evolving": (
        "id string, object_type string, currency string, status string, amount bigint, amount_captured bigint, "
        "amount_refunded bigint, created bigint, captured boolean, disputed boolean, livemode boolean, paid boolean, "
        "refunded boolean, balance_transaction string, calculated_statement_descriptor string, customer string, "
        "description string, payment_method string, receipt_email string, receipt_url string, "
        "billing_details_city string, billing_details_country string, billing_details_line1 string, "
        "billing_details_line2 string, billing_details_postal_code string, billing_details_state string, "
        "billing_details_email string, billing_details_name string, billing_details_phone string, "
        "billing_details_tax_id string, outcome_network_status string, outcome_risk_level string, "
        "outcome_seller_message string, outcome_type string, payment_method_details_type string, "
        "payment_method_details_card_brand string, payment_method_details_card_last4 string, "
        "payment_method_details_card_network string, payment_method_details_card_country string, "
        "payment_method_details_card_funding string, source_id string, source_brand string, source_last4 string, "
        "source_country string, source_funding string, outcome_risk_score bigint, "
        "payment_method_details_card_exp_month bigint, payment_method_details_card_exp_year bigint, "
        "source_exp_month bigint, source_exp_year bigint, invoice_ref string, etl_created_at timestamp, "
        "etl_updated_at timestamp"
    ),
    "rebuild_tickers": (
        "ticker string, market string, locale string, active boolean, cik string, composite_figi string, "
        "currency_name string, name string, primary_exchange string, share_class_figi string, type string, "
        "last_updated_utc timestamp, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_declared_endpoint": (
        "model string, endpoint_name string, runs_accepted bigint, runs_refused bigint, target_rows bigint, "
        "updated_rows bigint"
    ),
    "load_products_incremental": (
        "source_name string, run_at timestamp, mark_before string, outcome string, rows_published bigint, "
        "mark_after string"
    ),
    "load_charges_incremental": (
        "source_name string, run_at timestamp, mark_before string, outcome string, rows_published bigint, "
        "mark_after string"
    ),
    "commit_ticker_watermarks": (
        "source_name string, endpoint_name string, watermark_committed string, watermark_staged string, "
        "etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "restart_before_commit": (
        "ticker string, market string, name string, row_hash string, etl_created_at timestamp, "
        "etl_updated_at timestamp"
    ),
    "restart_between_tables": (
        "invoice_id bigint, line_item_id bigint, quantity bigint, product_name string, unit_price double, "
        "etl_created_at timestamp, etl_updated_at timestamp, customer_name string, invoice_updated_at timestamp"
    ),
    "resume_points": (
        "source_name string, endpoint_name string, resume_from string, uncommitted boolean, runs bigint, "
        "last_run_at timestamp"
    ),
    "high_water_marks": (
        "endpoint_name string, source_name string, run_at timestamp, scan_ok boolean, high_water string"
    ),
    "stage_lifecycle": "source_name string, run_at timestamp, stage_table string, state string, rows_staged bigint",
    "run_summary": (
        "endpoint_name string, run_day date, succeeded bigint, failed bigint, failures array<string>, alert boolean"
    ),
    "publish_to_database": (
        "id bigint, user_id bigint, title string, body string, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "page_answers": (
        "endpoint_name string, response_id bigint, source_name string, run_at timestamp, request string, "
        "attempts bigint, http_status int, state string, record_count int, link string"
    ),
    "scan_offset_pages": "source_name string, run_at timestamp, page_offset bigint, position int, product_id bigint",
    "scan_cursor_chain": (
        "source_name string, run_at timestamp, page_number int, starting_after string, record_count int, "
        "ending string"
    ),
    "scan_next_url_chain": (
        "source_name string, run_at timestamp, record_number bigint, page_number int, ticker string, market string"
    ),
    "scan_chain_resume": (
        "endpoint_name string, source_name string, run_at timestamp, page_number int, request string, "
        "record_count int, skipped boolean"
    ),
    "unreached_pages": (
        "endpoint_name string, response_id bigint, source_name string, run_at timestamp, request string, "
        "record_count int"
    ),
    "extract_records": (
        "endpoint_name string, response_id bigint, position int, source_name string, run_at timestamp, "
        "json_type string, field_count int, record_json string"
    ),
    "unreadable_responses": (
        "endpoint_name string, response_id bigint, source_name string, run_at timestamp, http_status int, "
        "reason string, retriable boolean, attempts bigint"
    ),
    "lookup_request_urls": "ip string, site string, path_url string, params_url string, input_rows bigint",
    "lookup_enrich_inputs": "input_id bigint, ip string, state string, location_id bigint, country string, city string",
    "lookup_unmatched_requests": (
        "source_name string, run_at timestamp, request_url string, problem string, input_rows bigint, attempts bigint"
    ),
    "json_path_map": "endpoint_name string, path string, json_type string, value_count bigint, record_count bigint",
    "unmapped_paths": (
        "endpoint_name string, path string, value_count bigint, source_count bigint, first_run_at timestamp, "
        "last_run_at timestamp"
    ),
    "suggest_model_columns": "path string, column_name string, json_type string, optional boolean, value_count bigint",
    "shred_object_anchor": (
        "response_id bigint, position int, brand string, last4 string, network string, country string, "
        "funding string, exp_month bigint, exp_year bigint"
    ),
    "shred_scalar_lists": "response_id bigint, position int, line_position int, invoice_id bigint, labels string",
    "shred_event_props": "event_id bigint, k bigint, error string",
    "coerce_values": (
        "endpoint_name string, response_id bigint, position int, field string, json_type string, as_int bigint, "
        "as_float double, as_str string, as_bool boolean, as_time timestamp"
    ),
    "row_hashes": "response_id bigint, position int, id string, hash_text string, row_hash string",
    "validation_errors": (
        "model string, response_id bigint, position int, child_position int, column_name string, error string"
    ),
    "validation_report": (
        "model string, column_name string, rows_checked bigint, null_values bigint, missing_errors bigint, "
        "type_errors bigint, sources_affected bigint"
    ),
    "first_validation_error": (
        "source_name string, run_at timestamp, model string, page_offset bigint, position int, child_position int, "
        "errors array<string>, invalid_rows bigint"
    ),
    "validate_max_length": "response_id bigint, position int, code string, code_length int, error string",
    "validate_custom_rules": (
        "response_id bigint, position int, child_position int, rule string, product_id bigint, reviewer_name string"
    ),
    "load_with_quarantine": (
        "source_name string, run_at timestamp, model string, rows_read bigint, rows_invalid bigint, "
        "rows_repeated bigint, rows_inserted bigint, rows_updated bigint, rows_unchanged bigint"
    ),
    "convert_before_stage": (
        "response_id bigint, position int, id string, currency string, receipt_email string, "
        "billing_details_phone string, row_hash string"
    ),
    "audit_grain_single": (
        "model string, source_name string, run_at timestamp, row_count bigint, null_keys bigint, "
        "distinct_keys bigint, grain_unique int"
    ),
    "audit_grain_composite": (
        "model string, source_name string, run_at timestamp, row_count bigint, null_keys bigint, "
        "distinct_keys bigint, grain_unique int"
    ),
    "audit_table_grains": (
        "table_name string, row_count bigint, distinct_keys bigint, repeated_keys bigint, largest_repeat bigint, "
        "grain_unique int"
    ),
    "duplicate_key_samples": (
        "source_name string, run_at timestamp, sample_rank int, product_id bigint, reviewer_name string, "
        "duplicate_count bigint"
    ),
    "audit_transaction_totals": (
        "source_name string, run_at timestamp, checked bigint, without_items bigint, mismatches bigint, "
        "first_mismatch_id bigint, item_amount_matches_transaction int"
    ),
    "audit_scorecard": (
        "source_name string, run_at timestamp, audit_name string, audit_value double, passed boolean, "
        "run_passed boolean"
    ),
    "audit_invoice_payments": (
        "source_name string, run_at timestamp, invoice_id bigint, total_amount double, line_count bigint, "
        "payment_count bigint, lines_amount double, paid_amount double, total_matches boolean, fully_paid boolean"
    ),
    "audit_reported_totals": (
        "source_name string, run_at timestamp, reported_total bigint, delivered_records bigint, distinct_ids bigint, "
        "shortfall bigint, complete boolean"
    ),
    "merge_latest_snapshot": (
        "ticker string, market string, locale string, active boolean, cik string, composite_figi string, "
        "currency_name string, name string, primary_exchange string, share_class_figi string, type string, "
        "last_updated_utc timestamp, etl_created_at timestamp, etl_updated_at timestamp, action string"
    ),
    "merge_action_counts": (
        "source_name string, run_at timestamp, model string, inserted bigint, updated bigint, unchanged bigint"
    ),
    "merge_change_feed": (
        "id bigint, version int, action string, source_name string, run_at timestamp, price double, stock bigint, "
        "previous_price double, replaced_at timestamp"
    ),
    "merge_changed_columns": "column_name string, updates bigint, sole_updates bigint, products_changed bigint",
    "stale_target_rows": "ticker string, market string, name string, active boolean, last_loaded_at timestamp",
    "stale_child_rows": (
        "product_id bigint, reviewer_name string, rating bigint, last_sent_at timestamp, product_sent_at timestamp"
    ),
    "verify_stored_hashes": "ticker string, market string, stored_hash string, computed_hash string",
    "evolve_target_schema": "column_name string, data_type string, origin string, row_count bigint, filled_rows bigint",
    "approx_key_counts": "model string, row_count bigint, approx_keys bigint",
    "approx_amount_quantiles": (
        "currency string, row_count bigint, min_amount bigint, max_amount bigint, p50 bigint, p90 bigint, p99 bigint"
    ),
    "approx_column_profile": (
        "column_name string, row_count bigint, null_count bigint, max_length int, approx_distinct bigint"
    ),
    "charge_totals_by_day": (
        "currency string, created_day date, charges bigint, disputed_charges bigint, amount decimal(38,0), "
        "amount_captured decimal(38,0), amount_refunded decimal(38,0), net_amount decimal(38,0)"
    ),
    "forecast_error_by_lead": "lead_hours bigint, pairs bigint, mean_error double, mean_abs_error double",
    "source_freshness": (
        "endpoint_name string, source_name string, runs bigint, last_run_at timestamp, last_outcome string, "
        "last_ok_at timestamp, failures_since bigint"
    ),
    "audit_against_production": (
        "source_name string, run_at timestamp, outcome string, not_older int, unchanged_share double, "
        "rows_published bigint"
    ),
    "load_audited_incremental": (
        "source_name string, run_at timestamp, mark_before string, outcome string, inserted bigint, updated bigint, "
        "unchanged bigint, mark_after string"
    ),
    "load_decimals_and_dates": (
        "invoice_id bigint, invoice_date date, customer_name string, total_amount decimal(18,2), "
        "etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_in_instalments": (
        "instalment int, id bigint, stock bigint, weight bigint, minimum_order_quantity bigint, title string, "
        "description string, category string, sku string, warranty_information string, shipping_information string, "
        "availability_status string, return_policy string, barcode string, qr_code string, thumbnail string, "
        "brand string, price double, discount_percentage double, rating double, dimensions_width double, "
        "dimensions_height double, dimensions_depth double, tags string, images string, created_at timestamp, "
        "updated_at timestamp, etl_created_at timestamp, etl_updated_at timestamp, review_count bigint"
    ),
    "load_list_then_lookups": (
        "id bigint, ip string, country string, city string, etl_created_at timestamp, etl_updated_at timestamp"
    ),
    "load_with_custom_paging": (
        "source_name string, run_at timestamp, reported_total bigint, outcome string, rows_published bigint"
    ),
    "query_published_tables": (
        "category string, product_count bigint, updated_products bigint, unreviewed_products bigint, "
        "review_count bigint, mean_review_rating double"
    ),
    "retry_recovery": (
        "endpoint_name string, http_status int, attempts bigint, requests bigint, retried bigint, recovered bigint"
    ),
    "landing_delays": "endpoint_name string, within_hours bigint, runs bigint",
    "kept_stage_conflicts": (
        "model string, run_at timestamp, source_name string, repeated_keys bigint, conflicting_keys bigint"
    ),
}


def format_schema(df):
    return ", ".join(map(" ".join, df.dtypes))
