"""Operators: DataFrame functions that do not reference file paths or save results.

Datasets     ``validation``, ``overview``, ``uploads``, ``upload_columns``
Profiling    ``missing``, ``summary``, ``distinct``, ``frequency``, ``correlation``, ``catalogue``
Features     ``text_index``, ``features``, ``splits``
Regression   ``training``, ``linear``, ``forest``, ``metrics``, ``grouped_regression``
Clustering   ``kmeans``, ``lloyd``, ``silhouette``
Baskets      ``baskets``, ``itemsets``, ``rules``
Time series  ``series``
Service      ``scaling``, ``storage``
Shared       ``cells``, ``ranking``, ``joins``
"""
