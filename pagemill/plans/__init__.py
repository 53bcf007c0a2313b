"""End-to-end jobs composed of sources and operators.

``ingest`` contains the loader's entry points. The other modules contain jobs with the signature
``job(spark, data_dir)``, which read their input tables from ``data_dir``.
"""
