WITH RECURSIVE sightings AS MATERIALIZED (
    SELECT DISTINCT id, nullif(link, '') AS link FROM news_entries WHERE id <> ''
),
reached (id, other) AS (
    SELECT id, id FROM sightings
    UNION
    SELECT reached.id, far.id
    FROM reached
    JOIN sightings AS near ON near.id = other
    JOIN sightings AS far ON far.link = near.link
),
members AS (SELECT id, min(other) AS group_id FROM reached GROUP BY id)
SELECT DISTINCT
    id, group_id,
    count(DISTINCT id) OVER (PARTITION BY group_id) AS group_ids,
    count(DISTINCT link) OVER (PARTITION BY group_id) AS group_links
FROM members
JOIN sightings USING (id)
