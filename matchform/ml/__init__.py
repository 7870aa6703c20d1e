"""Home-win models on Spark ML: feature preparation, fitting, comparison and experiments."""
