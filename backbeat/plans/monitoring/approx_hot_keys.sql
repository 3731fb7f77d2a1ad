SELECT entity, entity_id, count(*) AS estimated_plays, (SELECT count(*) FROM plays) AS total_plays
FROM (SELECT unnest(['user', 'track']) AS entity, unnest([user_id, track_id]) AS entity_id FROM plays)
WHERE entity_id IS NOT NULL
GROUP BY entity, entity_id
HAVING 100 * count(*) >= (SELECT count(*) FROM plays)
