"""Training-data preparation on Spark: language identification, exact and near
deduplication, substring and sentence deduplication, tokenising, scoring and packing.

Each module holds one operator with a general interface and a small ``*_report``
function that applies it to the ``documents`` or ``embeddings`` table of a folder.
Scratch tables are written below ``spark.checkpoint.dir``.
"""
