"""Schemas for the input tables and the tables that the jobs create."""

MAX_VALUE_LENGTH = 10

KEYED_TABLE_SCHEMA = f"id BIGINT, val VARCHAR({MAX_VALUE_LENGTH})"
PRODUCTS_SCHEMA = "id BIGINT, category_id BIGINT, title STRING, price INT"
CATALOG_CSV_SCHEMA = "id INT, category_id INT, title STRING, price INT"
PRICE_HISTORY_SCHEMA = (
    "name STRING, price INT, start_dt TIMESTAMP_NTZ, end_dt TIMESTAMP_NTZ"
)
PRICE_CHANGES_SCHEMA = "seq BIGINT, name STRING, price INT, changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"

INPUT_SCHEMAS = {
    "price_changes": PRICE_CHANGES_SCHEMA,
    "price_history": PRICE_HISTORY_SCHEMA,
    "price_lookups": "lookup_id BIGINT, name STRING, at_text STRING, asked_at TIMESTAMP_NTZ",
    "products": PRODUCTS_SCHEMA,
    "kv_rows": "id BIGINT, val STRING",
    "kv_requests": "seq BIGINT, op STRING, id BIGINT, val STRING, requested_at TIMESTAMP_NTZ",
    "sheet_rows": "row_id BIGINT, id_text STRING, val_text STRING",
    "catalog_files": (
        "file_id BIGINT, file_name STRING, delivered_at TIMESTAMP_NTZ, csv_text STRING"
    ),
    "workbook_files": (
        "file_id BIGINT, file_name STRING, delivered_at TIMESTAMP_NTZ, xlsx_bytes BINARY"
    ),
    "sql_scripts": "script_id BIGINT, file_name STRING, sql_text STRING",
}
