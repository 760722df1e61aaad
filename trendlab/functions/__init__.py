"""Column functions: categories, label flips, casts, packing, user functions."""
