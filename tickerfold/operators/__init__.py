"""General-purpose DataFrame operators. None of them assumes a uniform key distribution."""
