"""DuckDB reference SQL files."""
