"""End-to-end jobs and reports. Each public function of the form
``name(spark, tables_dir)`` reads the exported tables of ``tables_dir`` and
returns its result as a DataFrame; the building blocks underneath take and
return DataFrames so that they serve any source and sink."""
