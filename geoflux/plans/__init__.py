"""End-to-end jobs composed from the operators, reading tables and writing the store."""
