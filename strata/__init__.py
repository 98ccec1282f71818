"""strata: layered (bronze, silver, gold) retail data pipelines on Apache Spark.

The package is a small set of DataFrame-to-DataFrame building blocks
(``sources``, ``operators``, ``functions``, ``streaming``, ``plans``) and one
application of them, the retail flow in ``strata.retail``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
