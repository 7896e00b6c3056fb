"""DataFrame transformations, independent of input and output paths.

Unless documented otherwise, ``ratings`` must already be filtered by :func:`ratings.filter_valid_ratings`.
"""
