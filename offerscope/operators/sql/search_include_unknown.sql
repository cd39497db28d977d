-- The ten first AWS offers with at least 4 CPUs and 8 GB, unknown and zero prices kept.
SELECT CAST(row_number() OVER (ORDER BY price_hr ASC NULLS LAST, provider, offer_id, name NULLS LAST, cpus, ram_gb) AS INTEGER) AS rank,
       provider, offer_id, name, cpus, ram_gb, price_hr
FROM offers
WHERE provider = 'AWS'
  AND cpus >= 4 AND isfinite(cpus) AND ram_gb >= 8 AND isfinite(ram_gb)
ORDER BY rank LIMIT 10
