"""End-to-end jobs: each reads the stored tables under a root folder and
returns the result DataFrame. They compose the operators and are the entry
points a scheduler or notebook calls with ``(spark, root)``.
"""
