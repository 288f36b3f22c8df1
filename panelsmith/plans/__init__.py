"""Reports built from the tables in a landing directory.

Each report takes a SparkSession and the directory, connects sources to operators and returns a
DataFrame. Reports do not publish output; see ``panelsmith.jobs`` for the functions that do.
``stored_path`` points to stored panels to read instead of the landed ones, such as the output of
a refresh.
"""
