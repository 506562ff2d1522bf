"""opinari: text sentiment analytics on Spark.

Train a Naive Bayes sentiment classifier on a labelled corpus, score batch
tables and Structured Streaming sources with the same model, keep every
prediction in a replay-safe Parquet log, and answer dashboard queries over it.

Subpackages:

* ``functions`` – column expressions: text cleaning, the feature hash, request checks;
* ``sources``   – CSV uploads and inbox drops, the prediction log;
* ``operators`` – the classifier, feature tables, log reports, request scoring;
* ``streaming`` – inbox and request streams with restart-safe sinks;
* ``plans``     – ready-made jobs that read a folder of tables.
"""
