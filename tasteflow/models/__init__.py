"""Models on ``pyspark.ml``: genre classifiers and collaborative filtering."""
