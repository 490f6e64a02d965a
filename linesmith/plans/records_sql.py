"""DuckDB reference SQL for the keyed-record queries."""

SCAN_KEYED_RECORDS_SQL = "SELECT * FROM keyed_records"

DEDUPE_KEYED_RECORDS_SQL = """
SELECT * FROM keyed_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1"""

KEYED_RECORDS_KEY_COUNTS_SQL = """
SELECT field1, field2, count(*) AS rows, count(DISTINCT record_id) AS records
FROM keyed_records GROUP BY field1, field2"""

PARQUET_RECOMPRESS_SQL = SCAN_KEYED_RECORDS_SQL
PARQUET_CLUSTER_SQL = SCAN_KEYED_RECORDS_SQL
