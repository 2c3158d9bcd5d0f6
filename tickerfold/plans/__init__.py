"""Domain logic as DataFrame transformations. Nothing here accesses the store or the API."""
