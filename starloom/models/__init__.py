"""Rating and vote models trained on Spark."""
