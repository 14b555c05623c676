"""Readers for landed tables, each with a declared schema, plus flatteners of
nested registry, roster, catalog and workbook documents."""
