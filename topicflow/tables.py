"""Names of the input tables inside a data folder (one Parquet file or folder each)."""

LOG_RECORDS = "log_records"
USER_RECORDS = "user_records"
ENTITY_LINES = "entity_lines"
CONSUMER_OFFSETS = "consumer_offsets"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
