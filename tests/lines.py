"""Build small raw line tables for tests."""

from __future__ import annotations

import datetime as dt

from linesmith.sources.lines import LINE_SCHEMA


def line_table(spark, path: str, files: dict[str, list[str]], arrivals: dict[str, dt.datetime] | None = None,
               first_id: int = 1) -> str:
    """Write ``{file_name: [lines]}`` as a raw line table at ``path``; returns ``path``."""
    rows, next_id = [], first_id
    for i, (name, lines) in enumerate(files.items()):
        arrived = (arrivals or {}).get(name, dt.datetime(2020, 1, 1) + dt.timedelta(days=i))
        for n, text in enumerate(lines, start=1):
            rows.append((next_id, name, n, arrived, text))
            next_id += 1
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def tables(spark, base_dir: str, **tables_files) -> str:
    """Write several line tables named after the keyword arguments under ``base_dir``."""
    for name, files in tables_files.items():
        line_table(spark, f"{base_dir}/{name}.parquet", files)
    return base_dir


def observation(station: str, date: str, time: str = "0000", temperature: str = "+0100", place: str = "+10000+020000") -> str:
    """A made-up fixed-width weather line."""
    head = f"0000{station:>11}{date}{time}4{place}"
    return f"{head:<87}{temperature}1"
