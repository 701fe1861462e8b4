"""DataFrame operators: joins, Bloom filters, similarity joins and their helpers.

``joins``       shuffle join, last-row lookup join, key audits, unique-key checks
``skew``        many-to-many join that splits hot keys into bounded cells
``bloom``       Bloom filter build and probe, Bloom-pruned joins, pruning reports
``similarity``  q-gram profiles, postings, candidate pairs, exact and approximate joins
``ordered``     running aggregates and ranks without a single-task window
``components``  connected components by alternating star rounds
``updates``     score revision feed: validation, latest revision, merge, lateness
``learning``    distance cutoff tuning and a pair classifier
"""
