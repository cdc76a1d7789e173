"""absforge: turn a corpus of scientific-article XML into a summarization dataset with Spark.

The package is organised as Spark DataFrame operators:

* ``sources``    - corpus listings, manifests and binary example shards as DataFrames
* ``operators``  - parsing, extraction, tokenization, splitting, vocabulary, statistics, checks
* ``functions``  - column-expression building blocks (white space, sentences, tokens, codecs)
* ``plans``      - end-to-end jobs (dataset build, sinks) and named jobs over a table folder
* ``streaming``  - incremental and Structured Streaming variants of the jobs
"""

__version__ = "0.1.0"
