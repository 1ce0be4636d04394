-- uses: distinct_snapshots
SELECT DISTINCT ON (ticker, snapshot_date) *, fetched_at::DATE AS snapshot_date
FROM distinct_snapshots
ORDER BY fetched_at DESC
