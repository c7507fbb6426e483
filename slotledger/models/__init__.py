"""Data models from raw feeds to marts: staging, status resolution, slot fact and derived tables."""
