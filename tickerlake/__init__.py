"""PySpark jobs for daily market price bars.

See README.md; ``tickerlake.jobs`` has one function per job.
"""

__version__ = "0.1.0"
