-- csv_files, csv_headers and csv_texts: the deliveries split into fields, which are bound by header name.
csv_files AS (SELECT DISTINCT file_name FROM fare_csv_lines),
csv_content AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_name) AND starts_with(line_text, chr(65279))
                THEN line_text[2:] ELSE line_text END AS line
    FROM fare_csv_lines
),
csv_rows AS (
    SELECT file_name,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS source_row_number,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_content
    WHERE replace(line, ' ', '') != ''
),
csv_headers AS (
    SELECT file_name, fields AS header,
           [trim(regexp_replace(lower(field), '[\s&()-]+', '_', 'g'), '_') FOR field IN fields] AS column_names
    FROM csv_rows
    WHERE source_row_number = 0
),
csv_values AS (
    SELECT file_name, source_row_number, column_names, len(fields) > len(header) AS has_surplus_fields,
           [CASE WHEN field NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ) THEN field END FOR field IN fields] AS cells
    FROM csv_rows JOIN csv_headers USING (file_name)
    WHERE source_row_number > 0
),
csv_texts AS (
    SELECT cells[list_position(column_names, 'airline')] AS airline,
           cells[list_position(column_names, 'source')] AS source,
           cells[list_position(column_names, 'source_name')] AS source_name,
           cells[list_position(column_names, 'destination')] AS destination,
           cells[list_position(column_names, 'destination_name')] AS destination_name,
           cells[list_position(column_names, 'departure_date_time')] AS departure_date_time,
           cells[list_position(column_names, 'arrival_date_time')] AS arrival_date_time,
           cells[list_position(column_names, 'duration_hrs')] AS duration_hrs,
           cells[list_position(column_names, 'stopovers')] AS stopovers,
           cells[list_position(column_names, 'aircraft_type')] AS aircraft_type,
           cells[list_position(column_names, 'class')] AS class,
           cells[list_position(column_names, 'booking_source')] AS booking_source,
           cells[list_position(column_names, 'base_fare_bdt')] AS base_fare_bdt,
           cells[list_position(column_names, 'tax_surcharge_bdt')] AS tax_surcharge_bdt,
           cells[list_position(column_names, 'total_fare_bdt')] AS total_fare_bdt,
           cells[list_position(column_names, 'seasonality')] AS seasonality,
           cells[list_position(column_names, 'days_before_departure')] AS days_before_departure,
           file_name, source_row_number, has_surplus_fields
    FROM csv_values
)
