"""Jobs of (spark, data_dir): read the tables, run the operators, write outputs."""
