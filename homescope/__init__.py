"""homescope: property-listing analytics and price estimation on Spark.

The package cleans raw listing tables, derives model features, profiles
distributions and correlations, makes reproducible stratified splits, trains
and tunes random-forest price models with Spark ML, analyses their errors, and
prices tables or streams of homes with a tree-spread band.

Layout:

- ``sources``    reading listing, request, valuation and per-tree tables
- ``functions``  Column -> Column building blocks (parsing, features, text)
- ``operators``  DataFrame -> DataFrame operators (cleaning, profiling,
                 sampling, training, evaluation, scoring)
- ``plans``      composed jobs that take ``(spark, data_dir)``
- ``streaming``  Structured Streaming versions of the request and band jobs
"""

__version__ = "0.1.0"
