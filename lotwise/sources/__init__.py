"""Readers for input tables with declared schemas, holdings workbooks and wide-format price downloads."""
