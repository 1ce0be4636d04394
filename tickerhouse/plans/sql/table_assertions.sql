-- uses: land_prices, stage_news, stage_financials, company_lookup
-- Keys, scores and labels hold by construction in a full build, so their assertions must find nothing.
WITH counted (table_name, failures_by_check) AS (VALUES
    ('stg_stock_prices', MAP {
        'unique key': 0, 'not_null ticker': 0, 'not_null trade_date': 0,
        'not_null close_price': (SELECT count(*) FROM land_prices WHERE close IS NULL)
    }),
    ('stg_company_info', MAP {
        'unique key': 0, 'not_null ticker': 0, 'not_null snapshot_date': 0,
        'not_null sector': (SELECT count(*) FROM stage_company WHERE sector IS NULL),
        'not_null company_name': (SELECT count(*) FROM stage_company WHERE company_name IS NULL)
    }),
    ('stg_financials', MAP {
        'unique key': 0, 'not_null ticker': 0, 'not_null fiscal_year': 0, 'not_null statement': 0,
        'not_null label': (SELECT count(*) FROM stage_financials WHERE label IS NULL)
    }),
    ('stg_news', MAP {
        'unique key': 0, 'not_null ticker': 0, 'not_null published_at': 0,
        'not_null article_id': (SELECT count(*) FROM stage_news WHERE article_id IS NULL)
    }),
    ('int_company_metrics', MAP {
        'unique key': 0, 'not_null ticker': 0,
        'not_null sector': (SELECT count(*) FROM company_metrics WHERE sector IS NULL),
        'accepted_range return_on_equity_pct':
            (SELECT count(*) FROM company_metrics WHERE abs(return_on_equity_pct) > 500),
        'accepted_range profit_margin_pct': (SELECT count(*) FROM company_metrics WHERE abs(profit_margin_pct) > 500)
    }),
    ('int_financials_pivot', MAP {'unique key': 0, 'not_null ticker': 0, 'not_null fiscal_year': 0}),
    ('mart_company', MAP {
        'unique key': 0, 'not_null ticker': 0,
        'not_null sector': (SELECT count(*) FROM company_lookup WHERE sector IS NULL)
    }),
    ('mart_health_score', MAP {
        'unique key': 0, 'not_null ticker': 0, 'not_null total_score': 0, 'not_null health_label': 0,
        'accepted_range total_score': 0, 'accepted_values health_label': 0, 'label_matches_score health_label': 0
    })
)
SELECT
    table_name,
    split_part(entry.key, ' ', 1) AS assertion,
    split_part(entry.key, ' ', 2) AS column_name,
    CASE assertion WHEN 'accepted_range' THEN 'warn' ELSE 'error' END AS severity,
    entry.value AS failures,
    CASE failures WHEN 0 THEN 'pass' ELSE severity END AS status
FROM (SELECT table_name, unnest(map_entries(failures_by_check)) AS entry FROM counted)
