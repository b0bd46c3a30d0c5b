"""Domain logic for competition data, expressed as DataFrame transformations."""
