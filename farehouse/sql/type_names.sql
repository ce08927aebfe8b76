-- type_names: Spark's name for each of DuckDB's column types.
type_names(column_type, data_type) AS (
    VALUES ('VARCHAR', 'string'), ('BIGINT', 'bigint'), ('INTEGER', 'int'), ('BOOLEAN', 'boolean'),
           ('DATE', 'date'), ('TIMESTAMP', 'timestamp_ntz'), ('TIMESTAMP WITH TIME ZONE', 'timestamp'),
           ('DECIMAL(6,2)', 'decimal(6,2)'), ('DECIMAL(12,2)', 'decimal(12,2)')
)
