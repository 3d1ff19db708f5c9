"""Writers: published forecast, flattened line tables, quality counts, curated sales."""
