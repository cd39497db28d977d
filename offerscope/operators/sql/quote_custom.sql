-- Build-to-order quotes for every request from the stored rate cards.
WITH r AS (
  SELECT request_id, CAST(coalesce(cpus, 4) AS INTEGER) AS cpus, CAST(coalesce(ram_gb, 8) AS INTEGER) AS ram_gb,
         CAST(coalesce(gpus, 0) AS INTEGER) AS gpus, CAST(coalesce(gpu_ram_gb, 10) AS INTEGER) AS gpu_ram_gb
  FROM search_requests
), sized AS (
  SELECT r.*, c.region, c.name, c.type, c.cpu_rate, c.ram_rate, g.gpu_name, g.card_ram_gb, g.gpu_rate,
         CASE WHEN g.card_ram_gb IS NULL OR g.card_ram_gb = 0 THEN NULL
              ELSE least(greatest(r.gpus, CAST(ceil(r.gpu_ram_gb / g.card_ram_gb) AS BIGINT)), g.max_count) END AS cnt
  FROM r JOIN cpu_rate_cards c ON true JOIN gpu_rate_cards g ON g.region = c.region
  WHERE r.gpus > 0
)
SELECT request_id, c.region, c.name, c.type, r.cpus, r.ram_gb,
       CAST(NULL AS INTEGER) AS gpus, CAST(NULL AS VARCHAR) AS gpu_name, CAST(NULL AS DOUBLE) AS gpu_ram_gb,
       CAST(c.cpu_rate * r.cpus + c.ram_rate * r.ram_gb AS DECIMAL(18,10)) AS price_hr,
       CASE WHEN r.cpus = 0 THEN NULL ELSE floor(r.ram_gb / r.cpus) > 8 END AS high_memory,
       true AS meets_request
FROM r JOIN cpu_rate_cards c ON true
WHERE r.gpus <= 0
UNION ALL
SELECT request_id, region, name, type, cpus, ram_gb, CAST(cnt AS INTEGER) AS gpus, gpu_name,
       cnt * card_ram_gb AS gpu_ram_gb,
       CAST(cpu_rate * cpus + ram_rate * ram_gb + gpu_rate * cnt AS DECIMAL(18,10)) AS price_hr,
       CASE WHEN cpus = 0 THEN NULL ELSE floor(ram_gb / cpus) > 8 END AS high_memory,
       (cnt >= gpus AND cnt * card_ram_gb >= gpu_ram_gb) AS meets_request
FROM sized
