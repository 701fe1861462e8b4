"""joinwright: exact and similarity joins on Spark DataFrames.

The library answers two families of questions over large tables:

* filtered equi-joins of a roster (student) and a score table, by shuffle,
  by broadcast lookup, or after pruning either side with Bloom filters;
* string-similarity joins of two title lists by the Jaccard distance of
  their character q-gram bags, exactly (prefix filtering) or approximately
  (MinHash banding), plus the reports built on them.

Every operator is a function from DataFrames to a DataFrame, built from
Spark SQL expressions so Catalyst can prune columns, push filters to the
scan and plan the shuffles.  Sub-packages:

``sources``    readers for the line-oriented inputs and the text writers
``functions``  Column expressions (predicates, parsing, q-grams, distances)
``operators``  joins, Bloom filters, similarity, ordering, graph, learning
``plans``      end-to-end jobs and table-level queries
``streaming``  Structured Streaming versions of the update and title jobs
"""

__version__ = "0.1.0"
