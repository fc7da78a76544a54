"""CSV ingestion into typed raw tables, with invalid lines quarantined and counted."""
