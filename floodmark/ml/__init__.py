"""Classification and clustering models built on Spark ML."""
