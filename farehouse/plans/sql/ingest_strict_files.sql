WITH
-- include judged_deliveries,
-- include record_columns,
expected AS (
    SELECT list(column_name) AS known,
           list(column_name) FILTER (
               column_name NOT IN ('source_name', 'destination_name', 'aircraft_type', 'booking_source')
           ) AS required
    FROM record_columns
),
headers AS (
    SELECT file_name,
           (list_has_all((SELECT known FROM expected), column_names)
               AND list_has_all(column_names, (SELECT required FROM expected))) IS NOT TRUE AS bad_header
    FROM csv_files LEFT JOIN csv_headers USING (file_name)
),
faults AS (
    SELECT file_name, source_row_number, has_surplus_fields OR breaks_1 OR breaks_6 AS is_bad
    FROM judged JOIN csv_texts USING (file_name, source_row_number)
)
SELECT file_name, count(source_row_number) AS record_count, bad_header,
       count(*) FILTER (is_bad) AS bad_records, min(source_row_number) FILTER (is_bad) AS first_bad_row,
       NOT bad_header AND bad_records = 0 AS accepted, if(accepted, record_count, 0) AS staged_rows
FROM headers LEFT JOIN faults USING (file_name)
GROUP BY file_name, bad_header
