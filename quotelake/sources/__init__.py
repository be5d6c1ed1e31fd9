"""Declared schemas, table readers, bronze folders, published tables and keyed-merge stores."""
