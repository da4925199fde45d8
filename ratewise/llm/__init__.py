"""Jobs that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies the
operators to a folder of tables (``documents``, ``labels``, ``pages`` and
``benchmark``, each ``<name>.parquet``) with production parameters.

- ``quality``: quality classifier (n-gram support vectors scaled by class ratios)
- ``toxicity``: toxicity classifier that also finds the offending sentences
- ``exact``: exact duplicates; ``substrings``: repeated byte strings; ``simhash``: near duplicates
- ``contamination``: passages shared with benchmark items; ``licenses``: licence notices
- ``archives``: compressed web archives; ``pieces`` and ``token_counts``: tokenisation

Nothing outside this package imports it.
"""
