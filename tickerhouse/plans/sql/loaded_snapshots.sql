-- uses: stage_company, ingest_prices_company
-- Silver snapshots after two runs of the weekday job: all from a ticker's first fetch with bars on.
WITH landed AS (
    SELECT ticker, fetched_at::DATE AS snapshot_date
    FROM company_info
    JOIN ingest_prices_company USING (ticker, fetched_at)
    WHERE status <> 'failed'
)
SELECT * FROM stage_company SEMI JOIN landed USING (ticker, snapshot_date)
