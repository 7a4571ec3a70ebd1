SELECT ticker, market, lower(hex(etl_row_hash)) AS stored_hash,
    md5(concat(
        CASE WHEN active THEN 'True' ELSE 'False' END, '|', cik, '|', composite_figi, '|', currency_name, '|',
        replace(strftime(make_timestamp(epoch_us(last_updated_utc)), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', ''),
        '|', locale, '|', market, '|', name, '|', primary_exchange, '|', share_class_figi, '|', ticker, '|', type
    )) AS computed_hash
FROM published_tickers
WHERE stored_hash != computed_hash
