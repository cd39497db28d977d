-- The default search with unknown prices kept and each provider's last candidate dropped.
WITH c AS (
  SELECT provider, offer_id, name, cpus, ram_gb, price_hr,
         row_number() OVER (PARTITION BY provider
                            ORDER BY price_hr DESC NULLS FIRST, offer_id DESC, name DESC NULLS FIRST,
                                     cpus DESC, ram_gb DESC) AS from_end
  FROM offers
  WHERE (price_hr IS NULL OR price_hr <> 0)
    AND cpus >= 4 AND isfinite(cpus) AND ram_gb >= 8 AND isfinite(ram_gb)
)
SELECT CAST(row_number() OVER (ORDER BY price_hr ASC NULLS LAST, provider, offer_id, name NULLS LAST, cpus, ram_gb) AS INTEGER) AS rank,
       provider, offer_id, name, cpus, ram_gb, price_hr
FROM c WHERE from_end > 1
ORDER BY rank LIMIT 10
