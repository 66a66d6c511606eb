-- The inferred type and the fill of each column of each layout.
-- uses: file_lines
SELECT layout, column_name,
       CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (record_no > 0) AS n_rows, count(value) AS n_filled
FROM (SELECT *, if(record_no > 0, fields[list_position(header, column_name)], NULL) AS value
      FROM (SELECT *, array_to_string(list_sort(header), ';') AS layout, unnest(header) AS column_name
            FROM file_lines
            WHERE list_unique(header) = len(header) AND NOT odd_header AND NOT odd_quotes
              AND len(fields) <= len(header)))
GROUP BY layout, column_name
