"""Reusable DataFrame operators.

- ``aggregates``  counts, sums, keyed averages, products, top-k
- ``filters``     exact, null-safe, numeric and substring filters; key/value pairs
- ``profiling``   describe, category counts, distinct estimates, correlations,
                  histograms, 2-D densities, grouped quantiles
- ``sampling``    keyed samples, splits and folds; ordered previews
- ``dedup``       newest version per key, one row per key
- ``features``    category indexing and one-hot layout, vector assembly
- ``curves``      exact ROC and precision-recall curves and AUC at scale
- ``metrics``     regression and clustering quality
"""
