"""Jobs: each function takes a SparkSession and the folder holding the input tables and
returns the job's result as a DataFrame (jobs that write also leave their tables under
the session's checkpoint folder)."""
