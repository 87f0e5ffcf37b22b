"""textmill: text-corpus analytics as Spark DataFrame jobs.

Layers, from the bottom up:

* ``textmill.functions``: column expressions (tokenizers, Porter stemmer);
* ``textmill.sources``: corpus lines, export parsers, text sinks;
* ``textmill.operators``: frequencies, TF-IDF, taggers, boolean search;
* ``textmill.plans``: end-to-end jobs over a folder of Parquet tables;
* ``textmill.streaming``: the same tables kept current as files land;
* ``textmill.cli``: the batch jobs over raw files (``python -m textmill``).
"""
