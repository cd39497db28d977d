-- Which landed offer documents parse, with their product and priced-SKU counts.
SELECT doc_id,
       (json_valid(body) AND json_type(body) = 'OBJECT') AS parsed,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
            THEN CAST(coalesce(len(json_keys(body, '$.products')), 0) AS INTEGER) END AS products,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
            THEN CAST(coalesce(len(json_keys(body, '$.terms.OnDemand')), 0) AS INTEGER) END AS priced_skus
FROM offer_files
