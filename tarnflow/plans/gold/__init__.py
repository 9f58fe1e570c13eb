"""Bronze to gold: flatten JSON documents into typed columns and report on data quality."""
