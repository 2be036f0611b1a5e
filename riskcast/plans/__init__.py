"""Jobs: sources wired to operators, each taking a SparkSession and a data folder."""
