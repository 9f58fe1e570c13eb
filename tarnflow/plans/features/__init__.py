"""The per-user feature table, its maintenance jobs and its diagnostics."""
