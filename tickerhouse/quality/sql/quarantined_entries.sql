-- uses: judged_entries
SELECT
    ticker, fetched_at, item_pos, id, title, link, published,
    CASE
        WHEN is_stale THEN 'freshness'
        WHEN repeats_link THEN 'expect_column_values_to_be_unique'
        ELSE 'expect_column_values_to_not_be_null'
    END AS failed_expectation,
    CASE
        WHEN is_stale THEN 'published'
        WHEN repeats_link THEN 'link'
        WHEN published_at IS NULL THEN 'published'
        WHEN title IS NULL THEN 'title'
    END AS failed_column,
    newest_date AS quarantine_date
FROM judged_entries
WHERE newest_date IS NOT NULL AND failed_column IS NOT NULL
