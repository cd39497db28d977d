-- Providers whose newest row is seven days or more older than 2026-04-01.
WITH p AS (SELECT unnest(['AWS', 'AZURE', 'GCP']) AS provider),
     newest AS (SELECT provider, max(fetched_at) AS last_fetched FROM offers GROUP BY provider)
SELECT p.provider, newest.last_fetched,
       (newest.last_fetched IS NULL
        OR newest.last_fetched <= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 7 DAY) AS stale
FROM p LEFT JOIN newest USING (provider)
