"""Models trained on the exports. Feature engineering and inference run in Spark."""
