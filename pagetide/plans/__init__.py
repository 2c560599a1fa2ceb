"""Batch jobs that read stored tables, apply operators, persist their changes and return a report.

Every job takes ``(spark, source)``, where ``source`` is a folder of tables. Jobs that write also take
``output``, the state folder their changes are written to; see :mod:`pagetide.sources.store`.
"""
