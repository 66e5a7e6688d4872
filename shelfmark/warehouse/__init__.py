"""The star schema: four dimension tables, four fact tables, and their incremental loads."""
