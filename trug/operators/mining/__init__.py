"""Frequent itemsets and association rules. Baskets are rows with an ``items`` array of any atomic type.

Order, duplicates and nulls within an array are ignored, and a null array is treated as an empty basket.
"""
