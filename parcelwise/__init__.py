"""parcelwise: property-price analytics as Spark DataFrame jobs.

Table profiling, fitted feature encoders with out-of-fold output, nearest-point
geographic enrichment, cross-validated price models, ensembling and error
analysis, written against the DataFrame API so that Catalyst plans them and
the work scales out with the cluster.

Sub-packages:

* ``sources``   - reading listing, survey and prediction tables; writing results.
* ``functions`` - reusable column expressions (fold hashes, distances, errors).
* ``operators`` - fitted and stateless operators: encoders, binning, geo joins,
  profiling, evaluation, dimension reduction and model training.
* ``plans``     - named end-to-end jobs over a folder of tables.
* ``llm`` - text corpora for language-model training.
"""

__version__ = "0.1.0"
