-- uses: ticker_co_mentions
WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, shared_articles / sum(shared_articles) OVER (PARTITION BY giver) AS share,
        count(DISTINCT giver) OVER () AS nodes
    FROM (
        SELECT unnest([ticker_a, ticker_b]) AS giver, unnest([ticker_b, ticker_a]) AS taker, shared_articles
        FROM ticker_co_mentions
    )
),
ranks (step, ticker, neighbours, centrality) AS (
    SELECT DISTINCT 0, giver, 0::BIGINT, 1 / nodes FROM links
    UNION ALL
    SELECT step + 1, taker, count(*), 0.15 / nodes + 0.85 * sum(centrality * share)
    FROM ranks
    JOIN links ON giver = ticker
    WHERE step < 20
    GROUP BY step, taker, nodes
)
SELECT ticker, neighbours, centrality FROM ranks WHERE step = 20
