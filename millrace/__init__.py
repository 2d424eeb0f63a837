"""PySpark jobs for operations analytics at an industrial goods manufacturer.

``plans`` and ``streaming`` contain the jobs, ``operators`` the reusable DataFrame transformations they build on,
``functions`` the column expressions, and ``sources`` all file I/O.
"""

__version__ = "0.1.0"
