"""Writers for text, CSV and Parquet outputs, and the matching readers."""

from linesmith.sinks.files import (
    PARQUET_CODECS,
    csv_text_columns,
    normalize_codec,
    read_exact_csv,
    write_exact_csv,
    write_parquet,
    write_text_lines,
)

__all__ = [
    "PARQUET_CODECS",
    "csv_text_columns",
    "normalize_codec",
    "read_exact_csv",
    "write_exact_csv",
    "write_parquet",
    "write_text_lines",
]
