"""Generic relational operators: keep-first deduplication, dense surrogate keys,
constraint checks, dimension building, key lookups and ranking."""
