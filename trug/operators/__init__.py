"""Generic DataFrame operators for baskets, items, points and dimensions, with no plant-specific logic."""
