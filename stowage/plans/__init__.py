"""The self-storage migration: unit lists and rent rolls to five keyed tables."""
