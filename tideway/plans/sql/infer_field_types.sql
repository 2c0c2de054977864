-- uses: fetched_fields
SELECT product, field_name, count(*) AS n_values, count(*) - count(sent) AS n_empty,
       count(sent) - count(number) AS n_text,
       CASE WHEN n_text > 0 THEN 'string'
            WHEN bool_and(regexp_full_match(sent, ' *[+-]?\d{1,18} *')) THEN 'bigint'
            ELSE 'double' END AS field_type
FROM fetched_fields
GROUP BY product, field_name
