-- The ten cheapest spot offers with at least 8 CPUs and 8 GB; AWS has no spot prices.
SELECT CAST(row_number() OVER (ORDER BY spot_hr, provider, offer_id, name NULLS LAST, cpus, ram_gb) AS INTEGER) AS rank,
       provider, offer_id, name, cpus, ram_gb, spot_hr
FROM offers
WHERE spot_hr IS NOT NULL AND spot_hr <> 0 AND provider <> 'AWS'
  AND cpus >= 8 AND isfinite(cpus) AND ram_gb >= 8 AND isfinite(ram_gb)
ORDER BY rank LIMIT 10
