-- The latest capture of every page URL, with its number of landed rows.
SELECT url,
       arg_max(provider, fetched_at) AS provider,
       max(fetched_at) AS fetched_at,
       count(*) AS copies,
       count(DISTINCT html) > 1 AS changed
FROM price_pages
GROUP BY url
