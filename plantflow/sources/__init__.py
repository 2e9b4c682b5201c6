"""Table sources and sinks: declared schemas, Parquet reads and writes."""

from plantflow.sources.tables import (
    MissingColumnError,
    overwrite_partitions,
    read_linear_model,
    read_plant_hour,
    read_plant_minute,
    read_readings,
    read_requests,
    read_samples,
    read_svm_pairs,
    read_svm_support,
    read_table,
    run_folder,
    shared_root,
    table_path,
    write_table,
)

__all__ = [
    "MissingColumnError",
    "overwrite_partitions",
    "read_linear_model",
    "read_plant_hour",
    "read_plant_minute",
    "read_readings",
    "read_requests",
    "read_samples",
    "read_svm_pairs",
    "read_svm_support",
    "read_table",
    "run_folder",
    "shared_root",
    "table_path",
    "write_table",
]
