-- Requests naming an unknown provider.
SELECT request_id, providers
FROM search_requests
WHERE providers IS NOT NULL AND upper(trim(providers)) <> 'ALL'
  AND len(list_filter(list_transform(string_split(providers, ','), lambda x: lower(trim(x))),
                      lambda x: x NOT IN ('aws', 'azure', 'gcp'))) > 0
