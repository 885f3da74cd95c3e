"""Ready-made jobs and reports of the export warehouse.

Each public function takes ``(spark, data_dir)`` -- the folder holding the landed tables -- and
returns a DataFrame; jobs that maintain layers also write them below the configured output root.
"""
