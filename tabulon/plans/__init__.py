"""The end-to-end jobs, each a function of ``(spark, tables_dir)``.

* ``hr``       employee records, department dictionary, HR reports
* ``fuel``     fuel-economy records and the least-squares regression job
* ``flowers``  flower records and the depth-2 species tree job
* ``cars``     car inputs, z-scores and the k-means segmentation job

Next to them, ``<job>.sql`` states the result of a job in DuckDB SQL.
"""
