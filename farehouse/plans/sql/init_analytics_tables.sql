WITH
-- include type_names,
described AS (
    SELECT 'facts' AS table_name, column_name, row_number() OVER () AS position, column_type,
           (SELECT count(*) FROM fare_facts) AS row_count
    FROM (DESCRIBE fare_facts)
    UNION ALL
    SELECT 'airline_fares', column_name, row_number() OVER (), column_type, 0 FROM (DESCRIBE stored_airline_fares)
    UNION ALL
    SELECT 'airline_bookings', column_name, row_number() OVER (), column_type, 0 FROM (DESCRIBE stored_airline_bookings)
    UNION ALL
    SELECT 'season_fares', column_name, row_number() OVER (), column_type, 0 FROM (DESCRIBE stored_season_fares)
    UNION ALL
    SELECT 'top_routes', column_name, row_number() OVER (), column_type, 0 FROM (DESCRIBE stored_top_routes)
)
SELECT table_name, column_name, position::INTEGER AS column_position, data_type, row_count
FROM described JOIN type_names USING (column_type)
