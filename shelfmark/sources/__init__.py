"""Data I/O: declared input schemas, table sinks and the shared working directory."""
