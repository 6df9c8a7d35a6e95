"""Readers and writers for the viewing-log tables and the shared work folder."""

from viewlog.sources.tables import (
    CLEAN_LINE_SCHEMA,
    CLEAN_SCHEMA,
    METRICS_SCHEMA,
    RAW_FIELDS,
    VIEW_EVENTS_SCHEMA,
    read_metrics_store,
    read_quality_rules,
    read_table,
    read_view_events,
    read_view_log_lines,
    table_path,
)
from viewlog.sources.workspace import new_work_dir, shared_root

__all__ = [
    "CLEAN_LINE_SCHEMA",
    "CLEAN_SCHEMA",
    "METRICS_SCHEMA",
    "RAW_FIELDS",
    "VIEW_EVENTS_SCHEMA",
    "new_work_dir",
    "read_metrics_store",
    "read_quality_rules",
    "read_table",
    "read_view_events",
    "read_view_log_lines",
    "shared_root",
    "table_path",
]
