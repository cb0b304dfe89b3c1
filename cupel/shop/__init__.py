"""The built-in web shop: datasets, star schema and demo data generators."""
