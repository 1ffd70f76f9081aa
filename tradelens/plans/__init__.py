"""Ready-made jobs over a folder of landed tables.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame; jobs
that also write tables take an optional output folder, by default a folder
under the session's shared root (see :mod:`tradelens.session`).
"""
