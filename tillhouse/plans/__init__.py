"""The warehouse load: raw tables (bronze), the star schema (silver), reporting tables (gold)."""
