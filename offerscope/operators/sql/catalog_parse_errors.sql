-- One row per stored offer and parse error.
SELECT provider, offer_id, name, unnest(parse_errors) AS error FROM offers
