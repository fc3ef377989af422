"""Sources and sinks: raw export lines, the versioned table store, JDBC."""

from receiptlake.sources.exports import (
    ExportLines,
    classify_lines,
    land_jsonl,
    read_exports,
    scan_export_lines,
)

__all__ = ["ExportLines", "classify_lines", "land_jsonl", "read_exports", "scan_export_lines"]
