"""Landing and flattening of raw API response pages."""
