"""End-to-end jobs. Each is a function of (spark, data_dir) that reads the project tables from
``data_dir`` and returns its result as a DataFrame. Expected-result SQL constants beside a job state
the same result in plain SQL over tables of the same names; the tests compare the two."""
