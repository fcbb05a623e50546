"""passage_engine: document retrieval and question answering as Spark jobs.

Every stage takes and returns a DataFrame: uploaded files become page texts, overlapping
word chunks and embeddings; the embedded chunks become an exact vector index with a
metadata table; whole tables of questions are searched, turned into prompts and answered
by a pluggable text generator.
"""

__version__ = "0.1.0"


def _ship_code_with_closures() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_code_with_closures()
