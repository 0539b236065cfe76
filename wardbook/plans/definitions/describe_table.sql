SELECT unnest(range(1, 12)) AS column_position, unnest(${_stay_columns}) AS column_name,
       unnest(['bigint', 'date', 'date', 'string', 'string', 'string', 'string', 'date', 'float',
               'int', 'int']) AS data_type,
       column_position = 1 AS is_key, unnest(filled) AS non_null,
       (SELECT count(*) FROM stays) AS total_rows
FROM (SELECT list_value(*COLUMNS(*)) AS filled FROM (SELECT count(COLUMNS(*)) FROM stays))
