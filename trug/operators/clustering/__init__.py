"""Seeded k-means and related algorithms. All variants share the iteration loop and tie-breaking rule in ``lloyd``.

Choose a module based on the shape of the data:

* ``listed``: a small number of high-dimensional points.
* ``baskets``: a large number of low-dimensional points.
* ``sparse``: a large number of high-dimensional points.
* ``dense``: real-valued vectors.
"""
