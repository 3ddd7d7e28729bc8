"""Readers that turn tables, text files, whole files, JDBC tables and logs into DataFrames."""
