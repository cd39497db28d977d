"""Column expressions for cleaning scraped and landed values."""
