"""Writers: text lines, table snapshots, cell tables and message topics."""
