SELECT feed, field,
       CASE
           WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
           WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
           WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
           WHEN bool_and(kind = 'OBJECT') THEN 'struct'
           WHEN bool_and(kind = 'ARRAY') THEN 'array'
           ELSE 'string'
       END AS data_type
FROM (SELECT *, nullif(json_kind, 'NULL') AS kind FROM line_fields)
GROUP BY ALL
