-- Valid requests without any eligible offer, with their effective values.
WITH r AS (
  SELECT request_id,
         coalesce(cpus, 4) AS cpus, coalesce(ram_gb, 8) AS ram_gb,
         coalesce(gpus, 0) AS gpus, coalesce(gpu_ram_gb, 10) AS gpu_ram_gb,
         coalesce(spot, false) AS spot, coalesce(n, 10) AS n,
         (providers IS NULL OR upper(trim(providers)) = 'ALL') AS all_p,
         list_transform(string_split(providers, ','), lambda x: lower(trim(x))) AS pieces
  FROM search_requests
), answered AS (
  SELECT DISTINCT request_id FROM ({matches})
  WHERE (inc OR (price IS NOT NULL AND price <> 0)) AND n >= 1
)
SELECT request_id, CAST(cpus AS INTEGER) AS cpus, CAST(ram_gb AS INTEGER) AS ram_gb,
       CAST(gpus AS INTEGER) AS gpus, CAST(gpu_ram_gb AS INTEGER) AS gpu_ram_gb, spot
FROM r
WHERE (all_p OR len(list_filter(pieces, lambda x: x NOT IN ('aws', 'azure', 'gcp'))) = 0)
  AND request_id NOT IN (SELECT request_id FROM answered)
