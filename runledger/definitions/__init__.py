"""Reports on resource definitions: structure, change history and comparison with actual runs.

Most functions take the current definitions of one kind, as returned by ``Listings.definitions``.
"""
