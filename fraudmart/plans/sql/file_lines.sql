-- The non-empty lines of the transaction files split into fields; the header is record 0.
SELECT file_path, record_no, fields, first(fields) OVER w AS header, odd_quotes, first(odd_quotes) OVER w AS odd_header
FROM (SELECT file_path, record_no, len(regexp_extract_all(line, '"')) % 2 = 1 AS odd_quotes,
             [nullif(if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f), '')
              FOR f IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
      FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
            FROM (SELECT file_path,
                         [l FOR l IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                          IF l != ''] AS lines
                  FROM transaction_files)))
WINDOW w AS (PARTITION BY file_path ORDER BY record_no)
