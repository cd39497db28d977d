-- Every offer meeting the default request, ranked without a limit.
SELECT row_number() OVER (ORDER BY price_hr, provider, offer_id, name NULLS LAST, cpus, ram_gb) AS rank,
       provider, offer_id, name, cpus, ram_gb, price_hr
FROM offers
WHERE price_hr IS NOT NULL AND price_hr <> 0
  AND cpus >= 4 AND isfinite(cpus) AND ram_gb >= 8 AND isfinite(ram_gb)
