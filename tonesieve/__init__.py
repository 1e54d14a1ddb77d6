"""Label reader comments, train toxicity models and score new comments on Apache Spark."""
