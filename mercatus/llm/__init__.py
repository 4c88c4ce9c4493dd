"""Preparation of text corpora for training language models.

Each module holds one operator and a thin query that applies it to the
``documents`` table of a folder:

* ``language_id``      - language of a text from word-piece probabilities
* ``decontamination``  - benchmark passages found in documents by winnowing
* ``line_frequency``   - quality rules and boilerplate lines per source
* ``substring_dedup``  - repeated byte strings found with suffix arrays
* ``licenses``         - licence notices found by their rarest words
* ``secrets``          - credentials in text, filtered by a random forest
* ``near_duplicates``  - groups of near copies by SimHash fingerprints
* ``packing``          - documents packed into sequences of fixed length
* ``importance``       - documents chosen by importance resampling
* ``sharding``         - documents shuffled into shards
* ``conversation_tree`` - openings that conversations share, as a tree
* ``collocations``     - phrases whose words stand together more often than chance
* ``class_model``      - likelihood of texts under a model of word classes

Spark reads, shuffles and joins the rows. Numpy and Arrow work inside tasks
on batches of bounded size.
"""
